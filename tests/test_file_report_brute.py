"""The per-file report over the real export table equals a plain Python reading
of each file's bytes."""

from __future__ import annotations

import fnmatch
import re
import xml.etree.ElementTree as ET

from replenish.plans import jobs


def decode(content: bytes) -> tuple[str, str]:
    if content[:2] in (b"\xff\xfe", b"\xfe\xff"):
        codec = "utf-16-le" if content[:2] == b"\xff\xfe" else "utf-16-be"
        body = content[2:]
        body = body[: len(body) - len(body) % 2]
        return "UTF-16", body.decode(codec, errors="ignore")
    return "UTF-8", content.decode("utf-8", errors="replace")


def expected_report(rows) -> dict:
    out = {}
    for name, content in rows:
        if not fnmatch.fnmatchcase(name, "sales*.xml"):
            continue
        encoding, text = decode(bytes(content))
        text = re.sub(r"&(?!\w+;)", "&amp;", re.sub(r"&#[0-8];", "", text))
        elements = re.findall(r"(?s)<VOUCHER[\s>].*?</VOUCHER>", text)
        starts = len(re.findall(r"<VOUCHER[\s>]", text))
        corrupt = 0
        for e in elements:
            try:
                ET.fromstring(e)
            except ET.ParseError:
                corrupt += 1
        out[name] = (encoding, len(content), len(elements), corrupt, starts > len(elements), len(elements) == 0)
    return out


def test_file_report_matches_python(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/sales_files.parquet").select("file_name", "content").collect()
    expected = expected_report([(r.file_name, r.content) for r in raw])
    got = {
        r.source_file: (r.encoding, r.bytes, r.vouchers, r.corrupt_vouchers, r.truncated, r.unreadable)
        for r in jobs.run_ingest_file_report(spark, sf001).collect()
    }
    assert got == expected
    assert any(v[4] for v in got.values())
