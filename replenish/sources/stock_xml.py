"""Closing-stock reports from raw XML export files.

One export file per location: a report envelope whose ``TALLYMESSAGE``
elements pair a display name (``DSPACCNAME/DSPDISPNAME``) with a closing
quantity (``DSPSTKINFO/DSPCLQTY``). The files are read into the same shape as
the ``stock_exports`` table (one row per file, names and quantities as parallel
arrays), so :func:`replenish.operators.stock.load_stock` turns either into stock.

Elements are picked out with regular expressions rather than an XML parser, so a
damaged file still yields what it holds instead of failing the job. An empty
quantity element keeps its place in the list (as an empty string, read as 0), so
later quantities never shift onto the wrong product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.sources.voucher_xml import field_text
from replenish.sources.xml_exports import decode_export, glob_regex, with_types

# A display name directly inside an account-name element, possibly empty.
DISPLAY_NAME = re.compile(r"(?s)<DSPACCNAME>\s*(?:<DSPDISPNAME>(.*?)</DSPDISPNAME>|<DSPDISPNAME\s*/>)")

# A closing quantity, possibly empty.
CLOSING_QTY = re.compile(r"(?s)<DSPCLQTY>(.*?)</DSPCLQTY>|<DSPCLQTY\s*/>")

COMMENT = re.compile(r"(?s)<!--.*?-->")

HEADER_FIELDS = {"godown_name": "STOCKGODOWNNAME", "from_date": "SVFROMDATE", "to_date": "SVTODATE"}

REPORT = pa.schema([*((name, pa.string()) for name in HEADER_FIELDS), ("item_names", pa.list_(pa.string())), ("closing_qtys", pa.list_(pa.string()))])
REPORT_DDL = "godown_name string, from_date string, to_date string, item_names array<string>, closing_qtys array<string>"


def parse_stock_report(text: str) -> dict:
    """The header fields (None where missing), names and quantities of one report."""
    text = COMMENT.sub("", text)
    fields = {name: re.search(rf"(?s)<{tag}(?:\s[^>]*)?>(.*?)</{tag}>", text) for name, tag in HEADER_FIELDS.items()}
    return {name: found and field_text(found[1]) for name, found in fields.items()} | {
        "item_names": [field_text(name) for name in DISPLAY_NAME.findall(text)],
        "closing_qtys": [field_text(qty) for qty in CLOSING_QTY.findall(text)],
    }


def scan_stock_xml(files: DataFrame, glob: str = "*.xml") -> DataFrame:
    """Stock exports from files with ``file_name`` and ``content``: one row per
    file matching ``glob``, in the shape of the ``stock_exports`` table.
    ``export_id`` is a hash of the file name; ``exported_at`` is the file's
    modification time when the frame has one."""
    stamp = F.col("modificationTime") if "modificationTime" in files.columns else F.lit(None).cast("timestamp")
    texts = files.where(F.col("file_name").rlike(glob_regex(glob))).select(
        F.xxhash64("file_name").alias("export_id"), "file_name", stamp.alias("exported_at"), decode_export(F.col("content")).alias("text")
    )
    carried = texts.columns[:-1]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                file = batch.slice(row, 1)
                report = pa.RecordBatch.from_pylist([parse_stock_report(file["text"][0].as_py() or "")], REPORT)
                yield pa.record_batch([file[c] for c in carried] + report.columns, [*carried, *REPORT.names])

    rows = texts.mapInArrow(parse, f"{with_types(texts, carried)}, {REPORT_DDL}")
    return rows.select("export_id", "file_name", *REPORT.names, "exported_at")


def read_stock_files(spark: SparkSession, folder: str, glob: str = "*.xml") -> DataFrame:
    """Stock exports from a folder of raw export files (not recursive)."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .load(folder)
        .select(F.regexp_extract("path", r"[^/]*$", 0).alias("file_name"), "content", "modificationTime")
    )
    return scan_stock_xml(files, glob)
