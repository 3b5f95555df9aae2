"""Reloading export files into the ledger: a reload replaces that file's rows
and nothing else, and loading the same batch twice changes nothing.

All vouchers here are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from replenish.operators.ingest import ingest_lines
from replenish.plans.audit import load_with_audit
from replenish.plans.ledger import read_ledger, write_ledger
from replenish.schemas import VOUCHERS

EXPORTED = dt.datetime(2025, 1, 1)


def voucher(vid, file, date, *entries, centre="Branch A"):
    es = [(name, qty, None, None, None, ["Branch A"]) for name, qty in entries]
    return (vid, file, "Sales", str(vid), date, "Cash", centre, es, EXPORTED)


def load(spark, path, rows):
    v = spark.createDataFrame(rows, VOUCHERS)
    write_ledger(ingest_lines(v), v, path)
    return {tuple(r) for r in read_ledger(spark, path).drop("loaded_at").collect()}


def test_reload_replaces_only_that_file(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ledger"
    first = load(
        spark,
        path,
        [
            voucher(1, "sales_a.xml", "20250101", ("OUD", " 2 pcs"), ("MUSK", " 1 pcs")),
            voucher(2, "sales_b.xml", "20250102", ("ROSE", " 3 pcs")),
        ],
    )
    assert len(first) == 3
    # The same batch again: nothing changes.
    again = load(
        spark,
        path,
        [
            voucher(1, "sales_a.xml", "20250101", ("OUD", " 2 pcs"), ("MUSK", " 1 pcs")),
            voucher(2, "sales_b.xml", "20250102", ("ROSE", " 3 pcs")),
        ],
    )
    assert again == first
    # A re-export of sales_a.xml with one changed line replaces both old lines.
    changed = load(spark, path, [voucher(3, "sales_a.xml", "20250105", ("AMBER", " 4 pcs"))])
    assert {r for r in changed if r[4] == "sales_a.xml"} == {(dt.date(2025, 1, 5), "AMBER", "Branch A", 4.0, "sales_a.xml")}
    assert {r for r in changed if r[4] == "sales_b.xml"} == {r for r in first if r[4] == "sales_b.xml"}
    # A re-export whose lines are all invalid leaves that file with no rows.
    emptied = load(spark, path, [voucher(4, "sales_a.xml", "2025-01-05", ("AMBER", " 4 pcs")), voucher(5, "sales_a.xml", "20250106", ("AMBER", "n/a"))])
    assert {r[4] for r in emptied} == {"sales_b.xml"}


def test_second_identical_load_is_counted_as_such(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ledger"
    rows = [
        voucher(1, "sales_a.xml", "20250101", ("OUD", " 2 pcs"), ("OUD", " 2 pcs"), ("MUSK", "0")),
        voucher(2, "sales_b.xml", "20250231", ("ROSE", " 3 pcs")),
    ]
    v = spark.createDataFrame(rows, VOUCHERS)
    a = load_with_audit(spark, v, path).first()
    assert (a.files, a.vouchers, a.lines_parsed, a.duplicates_dropped, a.ledger_before, a.ledger_after) == (2, 2, 2, 1, 0, 1)
    b = load_with_audit(spark, v, path).first()
    assert b.ledger_before == a.ledger_after == b.ledger_after


def parquet_files(path):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(f"{path}/lines") for f in names if f.endswith(".parquet"))


def test_many_exports_give_few_files_that_dates_can_skip(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ledger"
    rows = [voucher(i, f"sales_{i}.xml", f"2025{1 + i % 12:02}15", (f"P{i}", " 1 pcs")) for i in range(300)]
    assert len(load(spark, path, rows)) == 300
    files = parquet_files(path)
    assert len(files) <= 12
    spans = []
    for file in files:
        dates = pq.read_table(file, columns=["sale_date"])["sale_date"].to_pylist()
        spans += [(min(dates), max(dates))] if dates else []
    spans.sort()
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    assert read_ledger(spark, path, "2025-03-01", "2025-03-31").count() == 25


def test_a_load_that_fails_changes_nothing(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ledger"
    before = load(spark, path, [voucher(1, "sales_a.xml", "20250101", ("OUD", " 2 pcs"))])
    v = spark.createDataFrame([voucher(2, "sales_a.xml", "20250102", ("MUSK", " 1 pcs"))], VOUCHERS)
    with pytest.raises(Exception):
        # The lines are written before the list of files turns out to be unreadable.
        write_ledger(ingest_lines(v), v.select(F.raise_error(F.lit("lost")).cast("string").alias("source_file")), path)
    assert len(parquet_files(path)) > 1
    assert {tuple(r) for r in read_ledger(spark, path).drop("loaded_at").collect()} == before
