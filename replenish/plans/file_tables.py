"""Tables whose rows come from files that can arrive again.

A load adds a folder with a few Parquet files to each table and then names itself,
in the small table ``loads``, as the current load of its files. Readers see only rows
of current loads. So a file that arrives again replaces its own rows and no others,
all tables of a load change at once, a load that fails changes none, and one that runs
twice counts once. Nothing is ever rewritten or deleted."""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class FileTables:
    """``key`` is the column that tells the files apart; every table has it."""

    spark: SparkSession
    root: str
    key: str = "source_file"

    def load(self, files: DataFrame, tables: dict[str, DataFrame], order_by: str | None = None) -> str:
        """Replaces the rows of ``files`` in the given tables and returns the load's name. A file without rows in one of
        them has none there afterwards. Tables are cut and sorted by ``order_by`` if they
        have that column, so that filters on it skip whole files."""
        now = time.time_ns()
        load = f"{now:020d}-{uuid.uuid4().hex}"
        for name, rows in tables.items():
            if order_by in rows.columns:
                rows = rows.repartitionByRange(order_by).sortWithinPartitions(order_by)
            rows.write.parquet(f"{self.root}/{name}/load={load}")
        at = dt.datetime.fromtimestamp(now / 1e9, dt.timezone.utc)
        current = files.select(self.key).distinct().select(self.key, F.lit(load).alias("load"), F.lit(at).alias("loaded_at"))
        # One file, one row for each file of the batch: the whole load becomes current at once.
        current.coalesce(1).write.mode("append").parquet(f"{self.root}/loads")
        return load

    def size(self, name: str, load: str) -> int:
        """How many rows a load gave a table."""
        return self.spark.read.parquet(f"{self.root}/{name}").where(F.col("load") == load).count()

    def loads(self) -> DataFrame | None:
        """The current load of each file and its time, or None before the first load."""
        try:
            every = self.spark.read.parquet(f"{self.root}/loads")
        except AnalysisException as missing:
            if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None
        return every.groupBy(self.key).agg(F.max(F.struct("load", "loaded_at")).alias("c")).select(self.key, "c.*")

    def rows_of(self, files: DataFrame, name: str, schema: str) -> DataFrame:
        """The current rows of some files, read from the folders of their loads only."""
        loads = self.loads()
        known = loads and [r.load for r in loads.join(files.select(self.key).distinct(), self.key, "left_semi").select("load").distinct().collect()]
        if not known:
            return self.spark.createDataFrame([], schema)
        return self.read(name, schema, known).join(files.select(self.key).distinct(), self.key, "left_semi")

    def read(self, name: str, schema: str, only: list[str] | None = None) -> DataFrame:
        """The current rows of a table with the columns of ``schema``; ``loaded_at`` may be one
        of them. Empty before the first load. ``only`` names the loads to look into."""
        empty = self.spark.createDataFrame([], schema)
        loads = self.loads()
        if loads is None:
            return empty
        stored = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in empty.schema if f.name != "loaded_at")
        rows = self.spark.read.schema(f"{stored}, load string").parquet(f"{self.root}/{name}")
        rows = rows if only is None else rows.where(F.col("load").isin(only))
        return rows.join(loads, [self.key, "load"]).select(*empty.columns)
