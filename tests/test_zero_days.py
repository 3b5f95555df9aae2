"""Days without sales are filled in where they are used, not shuffled."""

from __future__ import annotations

import datetime as dt

from replenish.operators.forecast import zero_fill_demand
from replenish.operators.seasonal import model_input

SALES = "product string, location string, sale_date date, quantity double"


def test_panel_is_filled_in_after_the_last_shuffle(spark):
    first, last = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
    rows = [("a", "x", first, 2.0), ("a", "x", dt.date(2024, 3, 1), 3.0), ("a", "x", dt.date(2024, 3, 1), 1.0), ("b", "x", last, 5.0)]
    stock = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "x")], "product string, location string")
    panel = zero_fill_demand(stock, spark.createDataFrame(rows, SALES))
    got = panel.collect()
    assert len(got) == len({(r.product, r.ds) for r in got}) == 3 * 366
    assert {(r.product, r.ds, r.demand) for r in got if r.demand} == {("a", first, 2.0), ("a", dt.date(2024, 3, 1), 4.0), ("b", last, 5.0)}
    plan = panel._jdf.queryExecution().sparkPlan().toString()
    assert "Join" in plan and "Join" not in plan[: plan.index("Generate")]


def test_series_reach_the_model_as_their_sale_days(spark):
    rows = [("a", "x", dt.date(2023, 1, 1), 2.0), ("a", "x", dt.date(2024, 1, 1), 3.0), ("b", "x", dt.date(2024, 1, 11), 5.0), ("b", "x", dt.date(2024, 1, 11), 1.0)]
    stock = spark.createDataFrame([("a", "x"), ("b", "x")], "product string, location string")
    holidays = spark.createDataFrame([("new year", dt.date(2024, 1, 1), 0, 1)], "holiday string, ds date, lower_window int, upper_window int")
    got = model_input(spark.createDataFrame(rows, SALES), stock, holidays, grain="daily").orderBy("product", "day").collect()
    assert [(r.product, r.is_future, r.days, r.y) for r in got if not r.is_future] == [("a", False, 365, 2.0), ("a", False, 11, 3.0), ("b", False, 1, 6.0)]
    assert [(r.product, r.days, len(r.holidays)) for r in got if r.is_future] == [("a", 45, 2), ("b", 45, 2)]
