"""The reorder-point plan and the hub order on a hand-worked example, and the
alternative policies on their edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from replenish.operators import planning
from replenish.operators.forecast import forecast_totals, lead_time_forecast

D = dt.date

# Sales lines, stock and forecasts worked out by hand (anchor 2025-06-30).
SALES = [
    (D(2025, 6, 30), "OUD", "Main Location", 730.0, "f1"),
    (D(2025, 1, 10), "OUD", "Branch A", 365.0, "f1"),
    (D(2025, 3, 1), "MUSK", "Main Location", 10.0, "f1"),
    (D(2025, 3, 1), "MUSK", "Branch A", 1095.0, "f1"),
    (D(2024, 4, 1), "ROSE", "Main Location", 60.0, "f1"),
    (D(2024, 6, 30), "ROSE", "Main Location", 31.0, "f1"),
    (D(2024, 7, 1), "ROSE", "Main Location", 73.0, "f1"),
    (D(2025, 2, 1), "IRIS", "Branch A", 500.0, "f1"),
]
STOCK = [
    ("OUD", "Main Location", 40.0),
    ("OUD", "Branch A", 10.0),
    ("MUSK", "Main Location", 0.0),
    ("MUSK", "Branch A", 0.0),
    ("ROSE", "Main Location", 10.0),
    ("AMBER", "Main Location", 20.0),
    ("CEDAR", "Branch A", 0.0),
]
FORECAST = [
    ("OUD", "Main Location", 90.0),
    ("OUD", "Branch A", 45.0),
    ("MUSK", "Main Location", 30.0),
    ("MUSK", "Branch A", 135.0),
    ("ROSE", "Main Location", 30.0),
    ("AMBER", "Main Location", 30.0),
    ("CEDAR", "Branch A", 30.0),
]


def frames(spark):
    sales = spark.createDataFrame(SALES, "sale_date date, product string, location string, quantity double, source_file string")
    stock = spark.createDataFrame(STOCK, "product string, location string, current_stock double")
    fc = spark.createDataFrame(FORECAST, "product string, location string, forecast_qty double")
    return sales, stock, fc


def test_location_plan_hand_worked(spark):
    sales, stock, fc = frames(spark)
    plan = {(r.product, r.location): r for r in planning.location_plan(sales, stock, fc).collect()}
    assert len(plan) == 7 and ("IRIS", "Branch A") not in plan
    expect = {
        ("OUD", "Main Location"): ("Fast-Moving", 730, 21.0, 111.0, 71.0),
        ("OUD", "Branch A"): ("Medium-Demand", 365, 5.25, 50.25, 40.25),
        ("MUSK", "Main Location"): ("Non-Moving", 10, 0.0, 30.0, 30.0),
        ("MUSK", "Branch A"): ("Ultra-Fast-Moving", 1095, 42.0, 177.0, 177.0),
        ("ROSE", "Main Location"): ("Seasonal", 73, 1.75, 31.75, 21.75),
        ("AMBER", "Main Location"): ("New-Product", 0, 0.0, 30.0, 10.0),
        ("CEDAR", "Branch A"): ("New-Product", 0, 0.0, 30.0, 30.0),
    }
    for key, (cat, annual, ss, rop, ideal) in expect.items():
        r = plan[key]
        assert (r.category, r.annual_sales, r.safety_stock, r.reorder_point, r.ideal_order_qty) == (
            cat,
            annual,
            ss,
            rop,
            ideal,
        ), key
    assert plan[("ROSE", "Main Location")].seasonal_avg_monthly == 30.44


def test_hub_order_hand_worked(spark):
    sales, stock, fc = frames(spark)
    order = {r.product: r for r in planning.hub_order(planning.location_plan(sales, stock, fc)).collect()}
    assert {p: r.reorder_qty for p, r in order.items()} == {"OUD": 72, "ROSE": 30}
    assert order["OUD"].total_system_ideal_requirement == 111.25
    assert sum(r.reorder_qty for r in order.values()) == 102


def test_hub_order_net_once(spark):
    sales, stock, fc = frames(spark)
    order = {r.product: r.reorder_qty for r in planning.hub_order(planning.location_plan(sales, stock, fc), net_once=True).collect()}
    # OUD: branch 40.25 + hub reorder point 111 - hub stock 40 = 111.25 -> 112.
    # AMBER: 0 + 30 - 20 = 10 -> at least the MOQ.
    assert order == {"OUD": 112, "ROSE": 30, "AMBER": 30}


def test_more_hub_stock_never_raises_an_order(spark):
    sales, stock, fc = frames(spark)
    base = {r.product: r.reorder_qty for r in planning.hub_order(planning.location_plan(sales, stock, fc)).collect()}
    more = stock.withColumn(
        "current_stock", F.when(F.col("location") == "Main Location", F.col("current_stock") + 25).otherwise(F.col("current_stock"))
    )
    after = {r.product: r.reorder_qty for r in planning.hub_order(planning.location_plan(sales, more, fc)).collect()}
    for p, q in after.items():
        assert q <= base.get(p, 0) or q == 30
    for q in list(base.values()) + list(after.values()):
        assert q == 0 or q >= 30


def test_empty_inputs_keep_schema(spark):
    sales, stock, fc = frames(spark)
    no_sales = sales.limit(0)
    plan = planning.location_plan(no_sales, stock, fc)
    assert {r.category for r in plan.collect()} == {"New-Product"}
    empty = planning.hub_order(planning.location_plan(sales, stock.limit(0), fc))
    assert empty.count() == 0 and empty.columns[0] == "product"


def test_lead_time_rules(spark):
    rows = [("A", "x", v) for v in (-5.0, 0.5)] + [("B", "x", 0.6), ("C", "x", 30.5), ("D", "x", 31.5), ("E", "x", float("nan"))]
    df = spark.createDataFrame(rows, "product string, location string, yhat double").withColumn("ds", F.current_date())
    got = {r.product: r.forecast_qty for r in lead_time_forecast(df).collect()}
    assert got == {"A": 0.0, "B": 30.0, "C": 30.0, "D": 32.0, "E": 0.0}
    totals = {r.product: r.forecast_qty for r in forecast_totals(df).collect()}
    assert totals == {"A": 30.0, "B": 0.6, "C": 30.5, "D": 31.5, "E": 30.0}


def test_buffer_reorder_rules(spark):
    # Made-up keys around one lead-time demand of 200 (forecast 200, multiplier 1).
    sales = spark.createDataFrame(
        [(D(2025, 6, 30), p, "x", 1.0, "f") for p in ("A", "B", "C", "D")],
        "sale_date date, product string, location string, quantity double, source_file string",
    )
    stock = spark.createDataFrame([("A", "x", 100.0), ("B", "x", 101.0), ("C", "x", 900.0)], "product string, location string, current_stock double")
    totals = spark.createDataFrame([(p, "x", 200.0) for p in ("A", "B", "C")], "product string, location string, forecast_qty double")
    plan = {r.product: r for r in planning.buffer_plan(sales, stock, totals).collect()}
    # One unit in the last year: recent_sales 1 < 1.5, annualized 1 <= 100 -> Slow-Moving, multiplier 0.5.
    assert plan["A"].category == "Slow-Moving" and plan["A"].lead_time_demand == 100.0
    assert plan["A"].reorder_qty == 30
    assert plan["B"].reorder_qty == 30
    assert plan["C"].reorder_qty == 30
    assert plan["D"].reorder_qty is None and plan["D"].lead_time_demand is None
