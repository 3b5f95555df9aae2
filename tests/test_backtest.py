"""Held-out accuracy: on made-up sales with a known pattern, both models forecast
the held-out lead time closely, and every stocked key gets one row per model."""

from __future__ import annotations

import datetime as dt
import math

from replenish.operators.backtest import forecast_backtest, holdout_split, tune_seasonal

SCHEMA = "sale_date date, product string, location string, quantity double, source_file string"


def made_up_sales():
    """Two years of daily sales with a weekly cycle for one product, sales every
    third day for another, and one line for a third; all made up for the test."""
    d0 = dt.date(2023, 1, 2)
    rows = []
    for i in range(730):
        day = d0 + dt.timedelta(i)
        rows.append((day, "STEADY", "Main Location", float(10 + 4 * (day.weekday() >= 5)), "f1"))
        if i % 3 == 2:
            rows.append((day, "RARE", "Branch", 6.0, "f1"))
    rows.append((d0, "ONCE", "Branch", 2.0, "f1"))
    return d0, rows


def test_held_out_error_is_small(spark):
    d0, rows = made_up_sales()
    sales = spark.createDataFrame(rows, SCHEMA)
    stock = spark.createDataFrame(
        [("STEADY", "Main Location", 5.0), ("RARE", "Branch", 1.0), ("ONCE", "Branch", 0.0), ("NEVER", "Branch", 3.0)],
        "product string, location string, current_stock double",
    )
    holidays = spark.createDataFrame([], "holiday string, ds date, lower_window int, upper_window int")
    got = {(r.product, r.model): r for r in forecast_backtest(sales, stock, holidays).collect()}
    assert len(got) == 8

    # The last 45 days held out: 45 days of STEADY, and RARE's sales in them.
    anchor = d0 + dt.timedelta(729)
    held = [r for r in rows if r[0] > anchor - dt.timedelta(45)]
    steady_actual = sum(r[3] for r in held if r[1] == "STEADY")
    rare_actual = sum(r[3] for r in held if r[1] == "RARE")
    assert got[("STEADY", "seasonal")].actual_units == steady_actual
    assert got[("RARE", "croston")].actual_units == rare_actual

    steady = got[("STEADY", "seasonal")]
    assert steady.reason == "fit" and steady.abs_error / steady.actual_units < 0.05
    # A steady 2 units a day on average: Croston recovers it almost exactly.
    rare = got[("RARE", "croston")]
    assert math.isclose(rare.forecast_units, 90.0, rel_tol=1e-6)
    assert rare.abs_error <= 6.0

    assert got[("ONCE", "seasonal")].reason == "short_history" and got[("ONCE", "seasonal")].forecast_units is None
    assert got[("NEVER", "croston")].reason == "no_sales" and got[("NEVER", "croston")].forecast_units == 0.0
    assert got[("NEVER", "seasonal")].actual_units == 0.0


def test_split_has_no_overlap(spark):
    _, rows = made_up_sales()
    train, held, cutoff = holdout_split(spark.createDataFrame(rows, SCHEMA), 45)
    c = spark.range(1).select(cutoff.alias("c")).first()["c"]
    assert train.agg({"sale_date": "max"}).first()[0] == c
    assert held.agg({"sale_date": "min"}).first()[0] == c + dt.timedelta(1)
    assert train.count() + held.count() == len(rows)


def test_backtest_job_covers_every_stocked_key(spark, sf0001):
    from replenish.plans import jobs

    bt = jobs.run_forecast_backtest(spark, sf0001)
    stock = jobs.run_load_stock(spark, sf0001)
    assert bt.count() == 2 * stock.count()
    assert bt.where("model = 'croston' and forecast_units is null").count() == 0


def test_settings_are_tried_on_the_held_out_days(spark):
    """A steady seller with a weekly cycle of fixed size on a falling trend, a rare one, one whose
    history ends at the cut-off, and two that cannot be fitted; all made up for the test."""
    d0, rows = made_up_sales()
    cut = d0 + dt.timedelta(729 - 45)
    rows += [(cut - dt.timedelta(i), "GONE", "Branch", 5.0, "f1") for i in range(2)]
    rows += [(cut + dt.timedelta(1), "NEW", "Branch", 9.0, "f1")] * 3
    sales = spark.createDataFrame(rows, SCHEMA)
    keys = [("STEADY", "Main Location"), ("RARE", "Branch"), ("GONE", "Branch"), ("NEW", "Branch"), ("ONCE", "Branch")]
    stock = spark.createDataFrame([(*k, 1.0) for k in keys], "product string, location string, current_stock double")
    holidays = spark.createDataFrame([("FAIR", d0, 0, 1)], "holiday string, ds date, lower_window int, upper_window int")
    got = tune_seasonal(sales, stock, holidays).collect()
    assert len({r[:3] for r in got}) == len(got) == 8
    held = {k: sum(q for day, p, l, q, _ in rows if (p, l) == k and day > cut) for k in keys[:3]}
    for r in got:
        assert r.keys == 3 and r.actual_units == sum(held.values())
        assert r.abs_error >= abs(r.forecast_units - r.actual_units)
        # A line of the rare seller is 6 units, and the model predicts one for each day.
        assert r.abs_error >= 45 * 6 - held[keys[1]] - 5
    assert [r.abs_error for r in got if r.chosen] == [min(r.abs_error for r in got)]
    none = tune_seasonal(sales.limit(0), stock, holidays).collect()
    assert [(r.keys, r.abs_error) for r in none] == [(0, 0.0)] * 8 and sum(r.chosen for r in none) == 1
