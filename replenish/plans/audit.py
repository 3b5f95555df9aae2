"""A sales load with an audit row: what was parsed, what deduplication removed,
and the ledger's size before and after.

Parsed lines are counted while the load itself runs (``DataFrame.observe``), so the
audit costs no extra pass over the vouchers' text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from replenish.config import DEFAULT_POLICY, Policy
from replenish.operators.ingest import dedup_sales, sales_lines
from replenish.plans.file_tables import FileTables
from replenish.plans.ledger import read_ledger, write_ledger
from replenish.schemas import LongType, StructField, StructType

AUDIT = StructType(
    [
        StructField("files", LongType()),
        StructField("vouchers", LongType()),
        StructField("lines_parsed", LongType()),
        StructField("duplicates_dropped", LongType()),
        StructField("ledger_before", LongType()),
        StructField("ledger_after", LongType()),
    ]
)


def load_with_audit(
    spark: SparkSession,
    vouchers: DataFrame,
    ledger_path: str,
    policy: Policy = DEFAULT_POLICY,
    signed: bool = False,
) -> DataFrame:
    """Loads ``vouchers`` into the ledger at ``ledger_path`` and returns one audit row."""
    before = read_ledger(spark, ledger_path).count()
    parsed = Observation("parsed")
    lines = sales_lines(vouchers, signed=signed).observe(parsed, F.count(F.lit(1)).alias("n"))
    load = write_ledger(dedup_sales(lines, policy), vouchers, ledger_path)
    after = read_ledger(spark, ledger_path).count()
    n_parsed = int(parsed.get["n"])
    n_kept = FileTables(spark, ledger_path).size("lines", load)
    inputs = vouchers.agg(
        F.count_distinct("source_file").cast("bigint").alias("files"),
        F.count(F.lit(1)).cast("bigint").alias("vouchers"),
    )
    return inputs.select(
        "files",
        "vouchers",
        F.lit(n_parsed).cast("bigint").alias("lines_parsed"),
        F.lit(n_parsed - n_kept).cast("bigint").alias("duplicates_dropped"),
        F.lit(before).cast("bigint").alias("ledger_before"),
        F.lit(after).cast("bigint").alias("ledger_after"),
    )
