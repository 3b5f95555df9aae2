"""From vouchers to sales lines: explode entries, resolve locations, parse
quantities and dates, drop invalid lines and duplicates, and report what was
dropped.

A voucher frame has ``voucher_id`` (optional), ``source_file``,
``voucher_type`` (optional), ``voucher_date``, ``cost_centre`` and ``entries``,
an array of structs with ``stock_item_name``, ``actual_qty`` and ``godowns``.
Vouchers read from the exported table and vouchers parsed from raw XML files
share this shape, so both go through the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.config import DEFAULT_POLICY, Policy
from replenish.functions.numeric import exact_sum
from replenish.functions.text import (
    DIGIT_COMMA,
    UNSIGNED_NUMBER,
    clean_location,
    clean_product,
    conform_location,
    conform_product,
    is_blank,
    sales_quantity,
    signed_sales_quantity,
    voucher_date,
)

CREDIT_NOTE = "Credit Note"

LINE_COLUMNS = ("sale_date", "product", "location", "quantity", "source_file")


def _optional(df: DataFrame, name: str, dtype: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def resolve_location(godowns: Column, cost_centre: Column) -> Column:
    """Raw location of a sales line: the first batch location with any text,
    else the voucher's cost centre when it has text, else none."""
    first_godown = F.try_element_at(F.array_except(godowns, F.array(F.lit(""), F.lit(None))), F.lit(1))
    centre = F.when(F.length(cost_centre) > 0, cost_centre)
    return F.coalesce(first_godown, centre)


def voucher_entries(vouchers: DataFrame) -> DataFrame:
    """One row per inventory entry, with its 1-based position and the voucher's
    parsed date. Vouchers with no entries give no rows."""
    v = vouchers.select(
        _optional(vouchers, "voucher_id", "bigint").alias("voucher_id"),
        F.col("source_file"),
        _optional(vouchers, "voucher_type", "string").alias("voucher_type"),
        F.col("voucher_date"),
        voucher_date("voucher_date").alias("sale_date"),
        F.col("cost_centre"),
        F.col("entries"),
    )
    # Zipping the three fields the ingest needs (rather than exploding whole
    # entries) lets the Parquet scan skip the other entry fields.
    fields = F.arrays_zip(
        F.col("entries.stock_item_name").alias("stock_item_name"),
        F.col("entries.actual_qty").alias("actual_qty"),
        F.col("entries.godowns").alias("godowns"),
    )
    return v.select(
        "voucher_id",
        "source_file",
        "voucher_type",
        "voucher_date",
        "sale_date",
        "cost_centre",
        F.posexplode(fields).alias("pos", "e"),
    ).select(
        "voucher_id",
        "source_file",
        "voucher_type",
        "voucher_date",
        "sale_date",
        (F.col("pos") + 1).cast("int").alias("entry"),
        F.col("e.stock_item_name").alias("stock_item_name"),
        F.col("e.actual_qty").alias("actual_qty"),
        resolve_location(F.col("e.godowns"), F.col("cost_centre")).alias("raw_location"),
    )


def valid_lines(vouchers: DataFrame, signed: bool = False) -> DataFrame:
    """Valid sales lines before deduplication, with the ``voucher_id`` and ``entry`` of each.

    A voucher without a strict ``yyyyMMdd`` date contributes nothing. The
    quantity is the first number in ``actual_qty``; unsigned by default, so a
    return counts as a sale. With ``signed=True`` a minus sign written before
    the number is kept and unsigned lines of credit notes are negated. Lines
    without a number, or with quantity 0, are dropped.
    """
    entries = voucher_entries(vouchers).where(F.col("sale_date").isNotNull())
    if signed:
        qty = signed_sales_quantity("actual_qty", F.col("voucher_type") == F.lit(CREDIT_NOTE))
        valid = qty.isNotNull() & (qty != 0)
    else:
        qty = sales_quantity("actual_qty")
        valid = qty > 0
    return entries.select(
        "voucher_id",
        "entry",
        "sale_date",
        clean_product("stock_item_name").alias("product"),
        clean_location("raw_location").alias("location"),
        qty.alias("quantity"),
        "source_file",
    ).where(valid)


def sales_lines(vouchers: DataFrame, signed: bool = False) -> DataFrame:
    """:func:`valid_lines` with the ledger's columns only."""
    return valid_lines(vouchers, signed).select(*LINE_COLUMNS)


def salvaged_lines(damaged: DataFrame) -> DataFrame:
    """The valid sales lines among the intact entries of damaged vouchers, by the rules of
    :func:`sales_lines` but without deduplication: each with its file, the ``number`` of its
    voucher there (``voucher``) and its own in the voucher (``entry``)."""
    whole = damaged.withColumn("voucher_id", F.struct("file_id", "number"))
    return valid_lines(whole).select(
        "voucher_id.file_id", "source_file", F.col("voucher_id.number").alias("voucher"), "entry", "sale_date", "product", "location", "quantity"
    )


def dedup_sales(lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Keeps one row per distinct value of the dedup columns (by default date,
    product, location, quantity and file). Spark combines duplicates map-side
    before the shuffle, so a hot product does not pile up in one task."""
    cols = list(policy.dedup_columns)
    return lines.select(*LINE_COLUMNS).dropDuplicates(cols)


def ingest_lines(vouchers: DataFrame, signed: bool = False, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Clean, deduplicated sales lines: ``sale_date, product, location, quantity, source_file``."""
    return dedup_sales(sales_lines(vouchers, signed=signed), policy)


def ingest_rejects(vouchers: DataFrame) -> DataFrame:
    """Every voucher or line that ingest drops, and kept lines whose quantity text
    reads differently than a person would read it.

    Reasons: ``bad_date`` (per voucher), ``blank_quantity``, ``no_number``,
    ``zero_quantity`` and ``ambiguous_quantity`` (a comma between digits, as in
    ``1,200``, or a minus sign before the number, which is ignored).
    """
    v = vouchers.select(
        _optional(vouchers, "voucher_id", "bigint").alias("voucher_id"),
        "source_file",
        "voucher_date",
    )
    bad_dates = v.where(voucher_date("voucher_date").isNull()).select(
        "voucher_id",
        F.lit(None).cast("int").alias("entry"),
        "source_file",
        F.lit("bad_date").alias("reason"),
        F.col("voucher_date").alias("raw_value"),
    )

    # Only the quantity text of each entry is exploded, so the scan reads no
    # item names or locations for this pass.
    lines = vouchers.select(
        _optional(vouchers, "voucher_id", "bigint").alias("voucher_id"),
        "source_file",
        voucher_date("voucher_date").alias("sale_date"),
        F.posexplode(F.col("entries.actual_qty")).alias("pos", "actual_qty"),
    ).where(F.col("sale_date").isNotNull()).withColumn("entry", (F.col("pos") + 1).cast("int"))
    raw = F.col("actual_qty")
    qty = sales_quantity(raw)
    first_at = F.regexp_instr(raw, F.lit(UNSIGNED_NUMBER))
    prefix = F.substring(raw, F.lit(1), first_at - F.lit(1))
    ambiguous = raw.rlike(DIGIT_COMMA) | (F.instr(prefix, "-") > 0)
    reason = (
        F.when(is_blank(raw), F.lit("blank_quantity"))
        .when(qty.isNull(), F.lit("no_number"))
        .when(qty == 0, F.lit("zero_quantity"))
        .when(ambiguous, F.lit("ambiguous_quantity"))
    )
    line_rejects = lines.select(
        "voucher_id",
        "entry",
        "source_file",
        reason.alias("reason"),
        raw.alias("raw_value"),
    ).where(F.col("reason").isNotNull())
    return bad_dates.unionByName(line_rejects)


def conform_sales(sales: DataFrame) -> DataFrame:
    """Sales lines of a company's own tables (``sale_date, product, location,
    quantity``) made fit for the features and plans. Names are stripped and put
    into the case of the ledger's; lines without a product or a location are left
    out. A quantity that is missing or no number counts as 0; repeated lines all count."""
    lines = sales.select(
        "sale_date",
        conform_product("product").alias("product"),
        conform_location("location").alias("location"),
        F.coalesce(F.nanvl(F.col("quantity").try_cast("double"), F.lit(0.0)), F.lit(0.0)).alias("quantity"),
    )
    return lines.where((F.col("product") != "") & (F.col("location") != ""))


def repeated_vouchers(vouchers: DataFrame) -> DataFrame:
    """One row per voucher that lies in two or more export files, with its contents,
    the smallest id (``first_id``), its rows (``copies``) and its ``files``. Two rows
    are the same voucher when type, number, date, party, location and entries are."""
    same = ["voucher_type", "voucher_number", "voucher_date", "party_name", "cost_centre", "entries"]
    groups = vouchers.groupBy(*same).agg(
        F.min("voucher_id").alias("first_id"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
    )
    return groups.where("files > 1")


def double_counted_units(repeated: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What each of :func:`repeated_vouchers` adds to the ledger: its own ``units``, and
    ``extra_units`` for every further file that counts it again."""
    # Each voucher is ingested as if it were a file of its own.
    lines = ingest_lines(repeated.withColumn("source_file", F.col("first_id").cast("string")), policy=policy)
    units = lines.groupBy(F.col("source_file").cast("bigint").alias("first_id")).agg(exact_sum("quantity").alias("units"))
    total = F.coalesce("units", F.lit(0.0))
    return repeated.join(units, "first_id", "left").select(
        "first_id",
        "voucher_number",
        voucher_date("voucher_date").alias("sale_date"),
        "copies",
        "files",
        total.alias("units"),
        (total * (F.col("files") - 1)).alias("extra_units"),
    )


def sales_rejects(vouchers: DataFrame) -> DataFrame:
    """Rejects of raw sales files (``vouchers`` with ``file_id`` and ``position``), each with
    its file, voucher and entry."""
    rejects = ingest_rejects(vouchers.withColumn("voucher_id", F.struct("file_id", "position")))
    return rejects.select(
        F.lit("sales").alias("kind"),
        F.col("voucher_id.file_id").alias("file_id"),
        F.col("source_file").alias("file_name"),
        F.col("voucher_id.position").alias("voucher"),
        "entry",
        "reason",
        "raw_value",
    )


def run_rejects(vouchers: DataFrame, stock_problems: DataFrame) -> DataFrame:
    """:func:`sales_rejects` and the problems of stock exports in one table."""
    stock = stock_problems.select(
        F.lit("stock").alias("kind"),
        F.col("export_id").alias("file_id"),
        "file_name",
        F.lit(None).cast("int").alias("voucher"),
        F.col("position").alias("entry"),
        "reason",
        "raw_value",
    )
    return sales_rejects(vouchers).unionByName(stock)
