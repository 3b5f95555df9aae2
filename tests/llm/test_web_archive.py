"""Pages survive the way through archives byte for byte."""

from __future__ import annotations

import hashlib
import os

from replenish.llm.web_archive import captures, page_captures, read_archives, write_archives
from replenish.plans.workspace import Workspace


def expected(pages):
    first = {}
    for i, _, html in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html or "", i)
    for i, _, html in pages:
        data = (html or "").encode()
        again = len(data) >= 100 and first[html] < i
        yield i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first[html] if again else None


def test_round_trip_of_odd_pages(spark, tmp_path):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    # Invented pages; one holds archive records itself, some end or begin in the separator.
    html = [None, "", "short", "short", "é" * 50, "é" * 50, "é" * 49, "\r\n\r\n", f"\r\n\r\n{inner}x{inner}", inner * 3, "\r\n" * 100, "a\r\n\r\n\r\n\r\nb", "z" * 3_000_000, "z" * 3_000_000]
    pages = [(i, None if i == 4 else f"http://x/{i}\r\nWARC-Type: odd", h) for i, h in enumerate(html)]
    df = spark.createDataFrame([(*p, 1) for p in reversed(pages)], "page_id long, url string, html string, first int").repartition(3)
    df.write.parquet(str(tmp_path / "pages.parquet"))
    assert {tuple(r)[:5] for r in page_captures(spark, str(tmp_path)).collect()} == set(expected(pages))

    path = Workspace.new(spark, "test").path("archives")
    write_archives(df, path)
    rows = captures(read_archives(spark, path)).collect()
    stored = sorted(bytes(r.response.payload) for r in rows if r.kind == "response")
    assert stored == sorted((h or "").encode() for i, h in enumerate(html) if i not in (5, 13))
    assert all(r.request.target == r.metadata.target == r.response.target for r in rows) and len(rows) == len(pages)


def test_all_pages_and_none(spark, sf001, tmp_path):
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet")).select("page_id", "url", "html")
    assert {tuple(r)[:5] for r in page_captures(spark, sf001).collect()} == set(expected([tuple(r) for r in pages.collect()]))
    pages.limit(0).write.parquet(str(tmp_path / "pages.parquet"))
    assert page_captures(spark, str(tmp_path)).count() == 0
