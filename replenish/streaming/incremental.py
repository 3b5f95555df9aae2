"""Incremental ingest of export files as they arrive.

A file-source stream (``binaryFile``) over the landing folder hands each
micro-batch only files it has not seen before; the set of processed files lives
in the query's checkpoint, so a stopped and restarted job neither repeats nor
skips a file. Each batch goes through the same XML scan and line rules as the
batch ingest and replaces the ledger's lines of its files, which makes a
replayed batch (after a failure between the write and the checkpoint commit)
harmless.

There is no watermark and no state: the dedup key contains the file name and a
file lands in exactly one batch, so back-dated vouchers are kept however late
their file arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from replenish.config import DEFAULT_POLICY, Policy
from replenish.operators.ingest import ingest_lines
from replenish.plans.ledger import write_ledger
from replenish.sources.xml_exports import scan_sales_xml, select_sales_files


# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Files per micro-batch. A backlog (the first run over a full landing folder)
# is loaded in several bounded batches, each committed to the checkpoint, so a
# failure repeats at most one batch and each ledger write touches at most this
# many file partitions.
MAX_FILES_PER_BATCH = 1000


def export_file_stream(
    spark: SparkSession,
    landing_dir: str,
    policy: Policy = DEFAULT_POLICY,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Streaming frame of new export files: ``file_name`` and ``content``."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", policy.sales_file_glob)
        .option("maxFilesPerTrigger", str(max_files_per_batch))
        .load(landing_dir)
    )
    return files.select(F.regexp_extract("path", r"[^/]*$", 0).alias("file_name"), "content")


def load_batch(batch: DataFrame, ledger_path: str, policy: Policy = DEFAULT_POLICY) -> None:
    """Parses one batch of export files and replaces their lines in the ledger."""
    files = select_sales_files(batch, policy.sales_file_glob)
    vouchers = scan_sales_xml(files, policy.sales_file_glob)
    lines = ingest_lines(vouchers, policy=policy)
    write_ledger(lines, files.select(F.col("file_name").alias("source_file")), ledger_path)


def start_incremental_ingest(
    spark: SparkSession,
    landing_dir: str,
    ledger_path: str,
    checkpoint_path: str,
    policy: Policy = DEFAULT_POLICY,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> StreamingQuery:
    """Starts the ingest stream. With ``available_now`` it loads every file not yet
    processed, in batches of at most ``max_files_per_batch`` files, and stops;
    otherwise it polls the folder at ``processing_time``."""
    writer = (
        export_file_stream(spark, landing_dir, policy, max_files_per_batch)
        .writeStream.foreachBatch(lambda df, _epoch: load_batch(df, ledger_path, policy))
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(
    spark: SparkSession,
    landing_dir: str,
    ledger_path: str,
    checkpoint_path: str,
    policy: Policy = DEFAULT_POLICY,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> None:
    """Loads every file that arrived since the last run, then returns."""
    query = start_incremental_ingest(
        spark, landing_dir, ledger_path, checkpoint_path, policy, True, None, max_files_per_batch
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
