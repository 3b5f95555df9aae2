"""The purchase order file handed to buyers: one UTF-8 CSV with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from replenish.functions.numeric import round_half_even
from replenish.operators.reports import number_partitions_in_order, tag_partitions


def write_orders_csv(order: DataFrame, path: str) -> None:
    """Writes the order as a single CSV file at ``path``, replacing whatever was
    there, also when the order is empty (the file then holds only the header).
    Rows are sorted by category, then product; doubles get exactly two decimals
    after half-even rounding, integers are written as they are.

    An order has at most one row per product, so one writer task is enough; it also sorts, which fixes the order of the lines."""
    cols = []
    for f in order.schema.fields:
        if isinstance(f.dataType, DoubleType):
            cols.append(F.format_string("%.2f", round_half_even(f.name, 2)).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    (
        order.repartition(1)
        .sortWithinPartitions("category", "product")
        .select(*cols)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_orders_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The order file read back as text, with ``position`` the 1-based data line."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    rows = spark.read.option("header", True).schema(schema).csv(path)
    # A file is read in the same splits, in file order, on every evaluation, so
    # split order plus the order inside each split is the line order.
    return number_partitions_in_order(tag_partitions(rows)).select("position", *columns)
