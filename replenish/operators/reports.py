"""Reports over ledgers, stock, classes and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replenish.functions.numeric import exact_sum
from replenish.operators.features import KEY
from replenish.plans.workspace import checkpoint_root

VOUCHER_COLUMNS = (
    "voucher_id",
    "source_file",
    "voucher_type",
    "voucher_number",
    "voucher_date",
    "party_name",
    "cost_centre",
    "exported_at",
)

ENTRY_FIELDS = ("stock_item_name", "actual_qty", "billed_qty", "rate", "amount", "godowns")


def category_counts(classes: DataFrame) -> DataFrame:
    """Number of keys per demand class that occurs."""
    return classes.groupBy("category").agg(F.count(F.lit(1)).alias("n"))


def order_summary(order: DataFrame) -> DataFrame:
    """Products to order and total units; always one row."""
    return order.agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("reorder_qty"), F.lit(0)).cast("bigint").alias("units"),
    )


def number_partitions_in_order(tagged: DataFrame, name: str = "position") -> DataFrame:
    """Adds the 1-based position of each row when the rows are read partition by
    partition, each in its own order. ``tagged`` must carry ``_part`` (the
    partition id) and ``_row`` (a ``monotonically_increasing_id``) and must give
    the same rows in the same partitions on every evaluation.

    A row's position is the number of rows in earlier partitions plus its index
    within its own. Only one row per partition (a count and an offset) is
    gathered and broadcast; the rows themselves stay where they are."""
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("_part", "_first", before.alias("_before"))
    position = (F.col("_before") + F.col("_row") - F.col("_first") + F.lit(1)).cast("int")
    columns = [c for c in tagged.columns if c not in ("_part", "_row")]
    return tagged.join(F.broadcast(offsets), ["_part"]).select(position.alias(name), *columns)


def tag_partitions(df: DataFrame) -> DataFrame:
    return df.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})


def global_position(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Adds the 1-based position of each row in ``order``, which must be a total
    order (no ties), without moving all rows into one task.

    Rows are range-partitioned and sorted on ``order``, so partition ``i`` holds
    a contiguous slice that precedes partition ``i + 1``. The tagged rows are
    checkpointed, so the partition counts and the numbering see the same split
    even if a task is retried (range boundaries come from a sample)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = tag_partitions(df.repartitionByRange(parts, *order).sortWithinPartitions(*order)).checkpoint()
    return number_partitions_in_order(tagged, name)


def sort_plan(plan: DataFrame) -> DataFrame:
    """Location plan in report order (location, category, product) with a 1-based
    position. Keys are unique, so the order is total."""
    ranked = global_position(plan.select(*KEY, "category", "ideal_order_qty"), ["location", "category", "product"])
    return ranked.select("position", *KEY, "category", "ideal_order_qty")


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most sales lines over all locations, ties by
    name. Only the top ``k`` rows leave each partition."""
    counts = sales.groupBy("product").agg(F.count(F.lit(1)).alias("lines"))
    top = counts.orderBy(F.desc("lines"), F.asc("product")).limit(k)
    w = Window.orderBy(F.desc("lines"), F.asc("product"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product", "lines")


def stock_throughput(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Sales lines beside the stock of their key; ratio is null at zero stock."""
    j = sales.join(stock.select(*KEY, "current_stock"), list(KEY), "inner")
    ratio = F.when(F.col("current_stock") != 0, F.col("quantity") / F.col("current_stock"))
    return j.select("sale_date", *KEY, "quantity", "source_file", "current_stock", ratio.alias("ratio"))


def _null_count(array: str, field: str):
    """Number of elements of ``array`` whose ``field`` is null."""
    return F.aggregate(array, F.lit(0).cast("bigint"), lambda acc, e: acc + F.when(e[field].isNull(), 1).otherwise(0))


def profile_vouchers(vouchers: DataFrame) -> DataFrame:
    """Row and null counts per voucher column and per entry field, in one pass:
    entry nulls are counted inside each voucher's array, without exploding it."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in VOUCHER_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(c))
    aggs.append(F.sum(F.size("entries")).alias("__entries"))
    for f in ENTRY_FIELDS:
        aggs.append(F.sum(_null_count("entries", f)).alias(f"entries.{f}"))
    one = vouchers.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("__rows").alias("rows"), F.col(c).alias("nulls")) for c in VOUCHER_COLUMNS]
    rows += [
        F.struct(
            F.lit(f"entries.{f}").alias("column_name"),
            F.col("__entries").alias("rows"),
            F.col(f"`entries.{f}`").alias("nulls"),
        )
        for f in ENTRY_FIELDS
    ]
    out = one.select(F.inline(F.array(*rows)))
    return out.select(
        "column_name",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint").alias("nulls"),
    )


def profile_stock(stock: DataFrame) -> DataFrame:
    """Entries, distinct products and locations, total units and zero-stock rows."""
    return stock.agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("product").alias("products"),
        F.count_distinct("location").alias("locations"),
        F.coalesce(exact_sum("current_stock"), F.lit(0.0)).alias("units"),
        F.count_if(F.col("current_stock") == 0).alias("zero_stock"),
    ).select(
        F.col("entries").cast("bigint"),
        F.col("products").cast("bigint"),
        F.col("locations").cast("bigint"),
        "units",
        F.col("zero_stock").cast("bigint"),
    )
