"""The whole scheduled run: what must hold whatever numbers the seasonal model
fits. Every stocked key gets one forecast and one plan row, the order keeps the
order rules, and the written order file is the returned order, line by line."""

from __future__ import annotations

import datetime as dt
import glob
import os

from replenish.config import DEFAULT_POLICY as P
from replenish.operators.planning import HUB_ORDER_COLUMNS
from replenish.plans import jobs
from replenish.plans.ledger import read_ledger, write_ledger
from replenish.plans.orders import read_orders_csv
from replenish.plans.workspace import checkpoint_root


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_run_publishes_consistent_tables(spark, sf0001):
    order = jobs.run_replenishment(spark, sf0001)
    rows = order.collect()
    assert order.columns == list(HUB_ORDER_COLUMNS)
    assert all(r.location == P.hub and r.category != "Non-Moving" and r.reorder_qty >= P.moq for r in rows)
    assert len({r.product for r in rows}) == len(rows)

    runs = glob.glob(os.path.join(_local(checkpoint_root(spark)), "runs", "replenishment_run-*"))
    run = max(runs, key=os.path.getmtime)
    stock_keys = {(r.product, r.location) for r in jobs.run_load_stock(spark, sf0001).collect()}
    forecast = spark.read.parquet(os.path.join(run, "forecast")).collect()
    plan = spark.read.parquet(os.path.join(run, "location_plan")).collect()
    assert sorted((r.product, r.location) for r in forecast) == sorted(stock_keys)
    assert sorted((r.product, r.location) for r in plan) == sorted(stock_keys)
    assert all(r.forecast_qty == 0 or r.forecast_qty >= P.moq for r in forecast)

    (csv,) = glob.glob(os.path.join(run, "orders", "part-*.csv"))
    back = read_orders_csv(spark, os.path.join(run, "orders"), list(HUB_ORDER_COLUMNS)).collect()
    expected = sorted(rows, key=lambda r: (r.category, r.product))
    assert [(b.position, b.product, b.reorder_qty) for b in back] == [
        (i, r.product, str(r.reorder_qty)) for i, r in enumerate(expected, start=1)
    ]
    assert open(csv, encoding="utf-8").readline().strip() == ",".join(HUB_ORDER_COLUMNS)


def test_run_adds_to_a_ledger_and_publishes_rejects(spark, sf0001, tmp_path):
    ledger = f"{tmp_path}/ledger"
    # A made-up earlier export, which the run's tables don't hold.
    earlier = spark.createDataFrame([(dt.date(2025, 6, 1), "OLD", "Shop", 4.0, "old.xml")], "sale_date date, product string, location string, quantity double, source_file string")
    write_ledger(earlier, earlier, ledger)
    jobs.run_replenishment(spark, sf0001, ledger=ledger)
    sales = read_ledger(spark, ledger)
    assert sales.where("source_file = 'old.xml'").count() == 1 and sales.count() > 1
    runs = glob.glob(os.path.join(_local(checkpoint_root(spark)), "runs", "replenishment_run-*"))
    table = lambda name: spark.read.parquet(os.path.join(max(runs, key=os.path.getmtime), name))
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(table("file_rejects")) == rows(jobs.run_run_rejects(spark, sf0001))
    assert rows(table("file_report")) == rows(jobs.run_ingest_file_report(spark, sf0001))
    assert rows(table("voucher_rejects")) == rows(jobs.run_ingest_rejects(spark, sf0001))
