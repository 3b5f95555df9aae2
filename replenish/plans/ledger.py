"""The sales ledger: clean sales lines, each with the export file it came from.

Loading a batch replaces the lines of the files in the batch, so loading the same
export twice changes nothing and a re-export replaces its earlier lines, also when it
no longer has any (see :mod:`replenish.plans.file_tables`). The number of files does
not depend on how many exports there are, and each holds a range of dates, so a date
filter skips the others."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.operators.ingest import LINE_COLUMNS
from replenish.plans.file_tables import FileTables
from replenish.schemas import LEDGER

LINES_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LEDGER.fields)


def write_ledger(lines: DataFrame, files: DataFrame, path: str) -> str:
    """Replaces the lines of ``files`` (with a column ``source_file``) in the ledger at
    ``path`` and returns the load's name."""
    return FileTables(lines.sparkSession, path).load(files, {"lines": lines.select(*LINE_COLUMNS)}, "sale_date")


def read_ledger(
    spark: SparkSession,
    path: str,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
) -> DataFrame:
    """Ledger rows with ``sale_date`` in the optional inclusive range. A ledger
    without any load reads as an empty frame with the ledger's schema."""
    df = FileTables(spark, path).read("lines", LINES_DDL)
    if start_date is not None:
        df = df.where(F.col("sale_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        df = df.where(F.col("sale_date") <= F.lit(end_date).cast("date"))
    return df


def ledger_scan(
    spark: SparkSession,
    path: str,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
) -> DataFrame:
    """The four typed analysis columns for an optional inclusive date range."""
    return read_ledger(spark, path, start_date, end_date).select("sale_date", "product", "location", "quantity")


def high_water_mark(ledger: DataFrame) -> DataFrame:
    """Latest sale date per source file, plus a row with a null file for the
    whole ledger (a rollup over the file)."""
    return (
        ledger.rollup("source_file")
        .agg(F.max("sale_date").alias("latest_sale_date"))
        .select("source_file", "latest_sale_date")
    )
