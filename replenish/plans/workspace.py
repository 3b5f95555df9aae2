"""Where jobs write their tables.

Tables go under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
so a lost executor's work is recomputed from a written table instead of from
the raw exports. Each run gets its own folder; nothing is ever deleted.
Only a local session without a checkpoint folder gets a private temporary one.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder. A local session without one gets a new
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is invisible to the other executors."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf = sc.getConf().get("spark.checkpoint.dir")
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="replenish-"))
    return sc.getCheckpointDir()


@dataclass
class Workspace:
    """A run folder for a job's tables."""

    spark: SparkSession
    root: str

    @classmethod
    def new(cls, spark: SparkSession, job: str, root: str | None = None) -> "Workspace":
        base = (root or checkpoint_root(spark)).rstrip("/")
        return cls(spark, f"{base}/runs/{job}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Writes ``df`` as Parquet and returns the written table. Later stages read
        the table, which cuts the lineage back to the raw inputs."""
        schema: StructType = df.schema
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.spark.read.schema(schema).parquet(self.path(name))

    def read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
