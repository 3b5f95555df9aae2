"""Stock on hand from per-location closing-stock exports.

An export is one row with parallel arrays of raw product names and closing
quantities. The location comes from the export's file name; the name printed
inside the file is not authoritative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replenish.functions.numeric import exact_sum
from replenish.functions.text import (
    DIGIT_COMMA,
    STOCK_NUMBER,
    clean_product,
    is_blank,
    location_from_file_name,
    product_text,
    stock_quantity,
    strip_ws,
)


def stock_entries(exports: DataFrame, *carried: str) -> DataFrame:
    """One row per (name, quantity) pair, paired by position and cut to the
    shorter list, with the ``carried`` columns of its export. A null quantity
    keeps its place and reads as 0."""
    n = F.least(F.size("item_names"), F.size("closing_qtys"))
    pairs = F.arrays_zip(
        F.slice("item_names", 1, n).alias("name"),
        F.slice("closing_qtys", 1, n).alias("qty"),
    )
    return exports.select(
        *carried,
        location_from_file_name("file_name").alias("location"),
        F.posexplode(pairs).alias("pos", "p"),
    ).select(
        *carried,
        "location",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("p.name").alias("raw_name"),
        F.col("p.qty").alias("raw_qty"),
    )


def load_stock(exports: DataFrame, *per: str) -> DataFrame:
    """Current stock per (product, location), and per value of the columns ``per``
    if there are any: entries that share a cleaned key, within or across exports,
    add up; each is floored at 0 first."""
    entries = stock_entries(exports, *per).select(
        *per,
        clean_product("raw_name").alias("product"),
        "location",
        stock_quantity("raw_qty").alias("qty"),
    )
    return entries.groupBy(*per, "product", "location").agg(exact_sum("qty").alias("current_stock"))


def stock_history(reports: DataFrame) -> DataFrame:
    """Stock per (report_date, product, location), read like :func:`load_stock`.

    A report holds until its location's next one, also when that one lists
    nothing: ``valid_to`` is the day before it, null for the latest report. The
    stock on a day is the rows reported by then whose ``valid_to`` is null or not
    before it."""
    stock = load_stock(reports, "report_date")
    dates = reports.select(location_from_file_name("file_name").alias("location"), "report_date").distinct()
    following = F.lead("report_date").over(Window.partitionBy("location").orderBy("report_date"))
    validity = dates.select("location", "report_date", F.date_sub(following, 1).alias("valid_to"))
    return stock.join(validity, ["location", "report_date"]).select(
        "report_date", "product", "location", "current_stock", "valid_to"
    )


def stock_rejects(exports: DataFrame) -> DataFrame:
    """Problems in stock exports: lists of different length (``count_mismatch``),
    and per paired entry ``empty_quantity``, ``no_number``, ``negative_clamped``,
    ``ambiguous_quantity`` (a leading ``.`` or a comma between digits) and
    ``blank_name``."""
    mismatch = exports.where(F.size("item_names") != F.size("closing_qtys")).select(
        "export_id",
        "file_name",
        F.lit(None).cast("int").alias("position"),
        F.lit("count_mismatch").alias("reason"),
        F.concat_ws("/", F.size("item_names").cast("string"), F.size("closing_qtys").cast("string")).alias(
            "raw_value"
        ),
    )
    e = stock_entries(exports, "export_id", "file_name")
    q = F.col("raw_qty")

    def problem(cond, reason, value):
        return F.when(cond, F.struct(F.lit(reason).alias("reason"), value.alias("raw_value")))

    checks = F.array(
        problem(is_blank(q), "empty_quantity", q),
        problem(~is_blank(q) & ~q.rlike("[0-9]"), "no_number", q),
        problem(F.regexp_extract(q, STOCK_NUMBER, 1).startswith("-"), "negative_clamped", q),
        problem(strip_ws(q).startswith(".") | q.rlike(DIGIT_COMMA), "ambiguous_quantity", q),
        problem(F.coalesce(product_text("raw_name"), F.lit("")) == "", "blank_name", F.col("raw_name")),
    )
    per_entry = (
        e.select("export_id", "file_name", "position", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("c"))
        .select(
            "export_id",
            "file_name",
            "position",
            F.col("c.reason").alias("reason"),
            F.col("c.raw_value").alias("raw_value"),
        )
    )
    return mismatch.unionByName(per_entry)
