"""Keeps ledger, rejects, audit and daily sales totals up to date as export files arrive.

Each batch of files is parsed once. Its lines, rejects, audit rows and daily totals then
become current together (see :mod:`replenish.plans.file_tables`), so a batch that runs
again after a failure leaves every table as after one run. Totals are kept as the share of
each source file: a new file adds its own share and touches no other.

Several files can have one name and thus be one source file. What they have in common
counts once, so their shares are worked out together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from replenish.config import DEFAULT_POLICY, Policy
from replenish.functions.numeric import exact_sum
from replenish.operators.ingest import LINE_COLUMNS, ingest_lines, sales_rejects
from replenish.plans.file_tables import FileTables
from replenish.plans.ledger import LINES_DDL
from replenish.sources.xml_exports import parsed_exports, vouchers_of

REJECTS_DDL = "kind string, file_id long, source_file string, voucher int, entry int, reason string, raw_value string"
AUDIT_DDL = "file_id long, source_file string, vouchers long, rejected long"
TOTALS_DDL = "source_file string, sale_date date, product string, location string, lines long, units double"
TOTALS_KEY = ("sale_date", "product", "location")


def load_files(files: DataFrame, path: str, policy: Policy = DEFAULT_POLICY) -> None:
    """Loads export files (``file_id``, ``file_name``, ``content``) into the tables at ``path``."""
    tables = FileTables(files.sparkSession, path)
    parsed = parsed_exports(files, policy.sales_file_glob).checkpoint()
    names = parsed.select("source_file").distinct()
    vouchers = vouchers_of(parsed, "file_id")
    lines = ingest_lines(vouchers, policy=policy)
    rejects = sales_rejects(vouchers).withColumnRenamed("file_name", "source_file")
    items = rejects.groupBy("file_id").agg(F.count("*").alias("rejected"))
    read = parsed.groupBy("file_id", "source_file").agg(F.count_if(F.col("position").isNotNull() & ~F.col("damaged")).alias("vouchers"))
    audit = read.join(items, "file_id", "left").fillna(0, ["rejected"])

    # Other files of the same names, loaded earlier. Those loaded again here are replaced.
    others = lambda name, ddl: tables.rows_of(names, name, ddl)
    own = parsed.select("file_id").distinct()
    lines = others("lines", LINES_DDL).select(*LINE_COLUMNS).unionByName(lines).distinct()
    rejects = others("rejects", REJECTS_DDL).join(own, "file_id", "left_anti").unionByName(rejects)
    audit = others("audit", AUDIT_DDL).join(own, "file_id", "left_anti").unionByName(audit)
    totals = lines.groupBy("source_file", *TOTALS_KEY).agg(F.count("*").alias("lines"), exact_sum("quantity").alias("units"))
    tables.load(names, {"lines": lines, "rejects": rejects, "audit": audit, "totals": totals}, "sale_date")


def start_live_totals(
    files: DataFrame, path: str, checkpoint: str, policy: Policy = DEFAULT_POLICY, processing_time: str | None = None
) -> StreamingQuery:
    """Loads a stream of export files batch by batch. It stops when all that have arrived are
    loaded, or with a ``processing_time`` waits for more. The checkpoint remembers which
    files have been loaded."""
    writer = files.writeStream.foreachBatch(lambda batch, _: load_files(batch, path, policy)).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def daily_totals(spark: SparkSession, path: str) -> DataFrame:
    """Lines and units per day, product and location, from the shares of all files."""
    shares = FileTables(spark, path).read("totals", TOTALS_DDL)
    return shares.groupBy(*TOTALS_KEY).agg(F.sum("lines").alias("lines"), exact_sum("units").alias("units"))
