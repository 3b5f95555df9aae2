"""Web archives (WARC 1.1): writing pages as captures and reading them back.

A capture is a request, a response and a metadata record. The request and the
metadata name the response's record id in ``WARC-Concurrent-To``, and a join on it
puts a capture together again, wherever its records lie. A response whose payload
another record has already is stored as a revisit of that one.

Spark's text source writes and reads the archives, so any file system that Spark
knows will do. Records end in an empty line, which is the writer's separator.
Files are compressed as a whole, so each is read in order by one task, record by
record; many files give many tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm.tables import corpus_table
from replenish.plans.workspace import Workspace

LINE, GAP = "\r\n", "\r\n\r\n"
#: Payloads with fewer bytes are always stored.
LEAST_REVISITED = 100


def _record(kind: str, record_id: Column, content_type: str, block: Column, *headers: tuple[str, Column]) -> Column:
    """A record without the empty line that ends it; headers that are null are left out."""
    lines = [("WARC-Type", F.lit(kind)), ("WARC-Record-ID", record_id), *headers, ("Content-Type", F.lit(content_type)), ("Content-Length", F.octet_length(block).cast("string"))]
    return F.concat(F.lit("WARC/1.1"), *(F.coalesce(F.concat(F.lit(f"{LINE}{name}: "), value), F.lit("")) for name, value in lines), F.lit(GAP), block)


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes each row of ``pages(page_id, url, html)`` as a capture under ``path``.

    Of the pages with an equal payload of at least 100 bytes, the one with the
    least ``page_id`` keeps it and the others revisit it. A null ``html`` is an
    empty payload, a null ``url`` gives no target. Control characters in a url,
    which no header can hold, become blanks."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.regexp_replace("url", r"[\x00-\x1F]", " ").alias("url"), payload.alias("payload"), F.sha2(F.encode(payload, "UTF-8"), 256).alias("digest"))
    first = pages.where(F.octet_length("payload") >= LEAST_REVISITED).groupBy("digest").agg(F.min("page_id").alias("first"))
    rows = pages.join(first, "digest", "left").withColumn("revisit", F.coalesce(F.col("page_id") > F.col("first"), F.lit(False)))
    new_id = lambda: F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))
    rows = rows.withColumns({"response_id": new_id(), "request_id": new_id(), "metadata_id": new_id()})
    target, about = ("WARC-Target-URI", F.col("url")), ("WARC-Concurrent-To", F.col("response_id"))
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.octet_length("payload").cast("string"), F.lit(GAP))
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")))
    revisited = ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    http = "application/http; msgtype="
    response = F.when(~F.col("revisit"), _record("response", F.col("response_id"), http + "response", F.concat(head, F.col("payload")), target, digest))
    response = response.otherwise(_record("revisit", F.col("response_id"), http + "response", head, target, digest, revisited))
    ask = F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{GAP}"))
    fields = F.concat(F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(LINE)), F.lit("")), F.coalesce(F.concat(F.lit("revisit-of: "), F.when(F.col("revisit"), F.col("first")).cast("string"), F.lit(LINE)), F.lit("")))
    records = F.array(
        _record("request", F.col("request_id"), http + "request", ask, target, about),
        response,
        _record("metadata", F.col("metadata_id"), "application/warc-fields", fields, target, about),
    )
    rows.select(F.explode(records).alias("value")).write.text(path, compression="gzip", lineSep=GAP)


_SCHEMA = "kind string, record_id string, concurrent_to string, target string, digest string, head string, payload binary"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record under ``path``: its type, ids, target, declared payload
    digest, the HTTP head or the fields of its block, and the payload.

    A record is as long as it says, so a payload may hold anything, archive
    records included. Bytes that belong to no record are skipped."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gap, keys = GAP.encode(), ("WARC-Type", "WARC-Record-ID", "WARC-Concurrent-To", "WARC-Target-URI", "WARC-Payload-Digest")
        rows, size, held, need, file = [], 0, bytearray(), None, None
        for batch in batches:
            for piece, name in zip(batch.column("value").to_pylist(), batch.column("file").to_pylist()):
                if name != file:
                    held, need, file = bytearray(), None, name
                held += piece + gap
                while held:
                    if need is None:
                        # A record starts with its version; its header ends at the first empty line.
                        end = held.find(gap) if held.startswith(b"WARC/") else -1
                        if end < 0:
                            held.clear()
                            break
                        header = dict(x.split(": ", 1) for x in held[:end].decode(errors="replace").split(LINE)[1:] if ": " in x)
                        start = end + len(gap)
                        need = start + int(header.get("Content-Length", 0))
                    if len(held) < need + len(gap):
                        break
                    block = bytes(held[start:need])
                    head, _, payload = block.partition(gap) if "http" in header.get("Content-Type", "") else (block, b"", b"")
                    rows.append([*map(header.get, keys), head.decode(errors="replace"), payload])
                    size += len(payload)
                    del held[: need + len(gap)]
                    need = None
                if size > 8 << 20 or len(rows) >= 4096:
                    yield table(rows)
                    rows, size = [], 0
        if rows:
            yield table(rows)

    def table(rows: list[list]) -> pa.RecordBatch:
        names = [x.split(" ")[0] for x in _SCHEMA.split(", ")]
        return pa.record_batch([pa.array(x, pa.binary() if n == "payload" else pa.string()) for n, x in zip(names, zip(*rows))], names=names)

    lines = spark.read.text(path, lineSep=GAP).select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"))
    return lines.mapInArrow(parse, _SCHEMA)


def captures(records: DataFrame) -> DataFrame:
    """One row for each response or revisit: ``(record_id, response, request, metadata)``,
    structs of the remaining columns of ``records``. A capture without a request
    or metadata record has null there; of several, one is kept."""
    rest = F.struct(*(c for c in records.columns if c not in ("kind", "record_id", "concurrent_to")))
    response = records.where("kind IN ('response', 'revisit')").select("record_id", F.struct("kind", rest.alias("record")).alias("response"))
    others = records.where("kind IN ('request', 'metadata') AND concurrent_to IS NOT NULL").groupBy(F.col("concurrent_to").alias("record_id"))
    others = others.agg(*(F.first(F.when(F.col("kind") == k, rest), ignorenulls=True).alias(k) for k in ("request", "metadata")))
    return response.join(others, "record_id", "left").select("record_id", F.col("response.kind").alias("kind"), F.col("response.record").alias("response"), "request", "metadata")


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """All ``pages`` written to archives, read back and put together again: size and
    digest of each payload, and which page it revisits. A stored payload's digest
    and size are taken from its bytes, a revisit's from its headers."""
    path = Workspace.new(spark, "web-archive").path("archives")
    write_archives(corpus_table(spark, root, "pages", "page_id", "url", "html"), path)
    stored = F.col("kind") == "response"
    records = read_archives(spark, path).select(
        "kind", "record_id", "concurrent_to", "target", "head",
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.regexp_extract("head", r"Content-Length: (\d+)", 1).try_cast("long")).alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.substring_index("digest", ":", -1)).alias("payload_digest"),
    )
    field = lambda name: F.regexp_extract("metadata.head", rf"(?m)^{name}: (-?\d+)", 1).try_cast("long")
    return captures(records).select(
        field("page-id").alias("page_id"), "response.payload_bytes", "response.payload_digest", F.col("kind").alias("record_type"), field("revisit-of").alias("refers_to"),
        F.col("response.target").alias("url"), F.col("request.head").alias("request"),
    )
