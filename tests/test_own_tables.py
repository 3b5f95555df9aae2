"""Dated stock, a company's own sales, copied vouchers and the rejects of a run, worked by hand."""

from __future__ import annotations

import datetime as dt

from replenish.operators.ingest import conform_sales, double_counted_units, repeated_vouchers
from replenish.operators.planning import demand_classes
from replenish.operators.stock import stock_history
from replenish.plans import jobs
from replenish.schemas import STOCK_HISTORY, VOUCHERS


def test_a_report_holds_until_the_next_one(spark):
    may, june, july = dt.date(2025, 5, 31), dt.date(2025, 6, 30), dt.date(2025, 7, 31)
    rows = [
        (1, "Al_Quoz.xml", may, ["Oud", "oud ", "Musk"], ["2 pcs", "3 pcs"], None),
        (2, "al quoz.xml", june, [], [], None),
        (3, "AL_QUOZ.xml", july, ["Musk"], [None], None),
        (4, "Deira.xml", may, ["Oud"], ["(-)5 pcs"], None),
    ]
    got = {tuple(r) for r in stock_history(spark.createDataFrame(rows, STOCK_HISTORY)).collect()}
    assert got == {
        (may, "OUD", "Al Quoz", 5.0, dt.date(2025, 6, 29)),
        (july, "MUSK", "Al Quoz", 0.0, None),
        (may, "OUD", "Deira", 5.0, None),
    }


def test_own_sales_are_conformed_and_classified(spark):
    day = dt.date(2025, 6, 30)
    rows = [
        (day, " oud_1 ", "al-quoz 2b", 4.0),
        (day, "OUD_1", "AL-QUOZ 2B ", -1.0),
        (day, "OUD_1", "Al-Quoz 2B", float("nan")),
        (None, "musk", "deira", 9.0),
        (day, " ", "deira", 9.0),
        (day, "musk", None, 9.0),
    ]
    sales = conform_sales(spark.createDataFrame(rows, "sale_date date, product string, location string, quantity double"))
    got = {(r.product, r.location): (r.annual_sales, r.recent_sales) for r in demand_classes(sales).collect()}
    assert got == {("OUD_1", "Al-Quoz 2B"): (3.0, 3.0), ("MUSK", "Deira"): (0.0, 0.0)}


def test_copies_count_once_per_further_file(spark):
    entry = lambda name, qty: (name, qty, None, None, None, ["Deira"])
    sale = [entry("Oud", "2 pcs"), entry("oud", "2 pcs"), entry("Musk", "1 pcs")]
    voucher = lambda i, file, number, day="20250601", entries=sale: (i, file, "Sales", number, day, "Cash", None, entries, None)
    rows = [
        voucher(5, "a.xml", "1"), voucher(3, "b.xml", "1"), voucher(4, "b.xml", "1"), voucher(9, "c.xml", "1"),
        voucher(6, "a.xml", "2"), voucher(7, "a.xml", "2"),
        voucher(1, "a.xml", "3", None), voucher(2, "b.xml", "3", None),
        voucher(10, "a.xml", "4"), voucher(11, "b.xml", "4", entries=sale[::-1]),
    ]
    repeated = repeated_vouchers(spark.createDataFrame(rows, VOUCHERS))
    got = {tuple(r) for r in double_counted_units(repeated).collect()}
    assert got == {(3, "1", dt.date(2025, 6, 1), 4, 3, 3.0, 6.0), (1, "3", None, 2, 2, 0.0, 0.0)}


def test_rejects_of_a_run_have_unique_places(spark, sf0001):
    rows = jobs.run_run_rejects(spark, sf0001)
    keys = rows.select("kind", "file_id", "voucher", "entry", "reason")
    assert rows.count() == keys.distinct().count()
    stock = rows.where("kind = 'stock'").count()
    assert stock == jobs.run_stock_rejects(spark, sf0001).count()
    assert rows.where("kind = 'sales' AND voucher IS NULL").count() == 0
    assert rows.where("kind = 'sales' AND (reason = 'bad_date') <> (entry IS NULL)").count() == 0
