"""Readers for the exported tables, one Parquet dataset per table.

A table lives at ``<root>/<name>.parquet``. Scans use the declared schemas, so
projections and filters reach the Parquet reader as ``ReadSchema`` and
``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.schemas import INPUT_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(root, name))


def spread(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Hash-distributes ``df`` on ``keys`` over the cluster's cores when it has
    fewer partitions than cores, and returns it unchanged otherwise.

    A large table arrives in many file splits and is never reshuffled here. A
    small table stored as one row group is read by a single task; spreading it
    on a unique key (deterministic, so a retried task sees the same rows) lets
    the CPU-heavy parsing that follows use every core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def vouchers(spark: SparkSession, root: str, spread_rows: bool = True) -> DataFrame:
    """The voucher table; spread over all cores when it arrives in few splits,
    because every line goes through text cleaning and parsing."""
    df = read_table(spark, root, "vouchers")
    return spread(df, "voucher_id") if spread_rows else df


def sales_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sales_files")


def sales_file_stream(spark: SparkSession, root: str) -> DataFrame:
    """The table of export files as a stream of what is added to it."""
    # A stream reads a folder, or whatever matches a pattern. This one matches the table alone,
    # whether it is a folder or a single file.
    return spark.readStream.schema(INPUT_SCHEMAS["sales_files"]).parquet(table_path(root, "{sales_files}"))


def stock_exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stock_exports")


def planner_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "planner_forecasts")


def holidays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "holidays")


def stock_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stock_history")


def order_line_sales(spark: SparkSession, root: str) -> DataFrame:
    """One sale per order line: its ship day, the part's name as product, the
    supplier's nation as location, and the quantity."""
    lines, parts, suppliers, nations = (
        spark.read.parquet(table_path(root, name)) for name in ("lineitem", "part", "supplier", "nation")
    )
    return (
        lines.join(parts, lines["l_partkey"] == parts["p_partkey"])
        .join(suppliers, lines["l_suppkey"] == suppliers["s_suppkey"])
        .join(nations, suppliers["s_nationkey"] == nations["n_nationkey"])
        .select(
            F.col("l_shipdate").cast("date").alias("sale_date"),
            F.col("p_name").alias("product"),
            F.col("n_name").alias("location"),
            F.col("l_quantity").alias("quantity"),
        )
    )
