"""Plans of many days in one run equal runs on the sales and stock of one day alone."""

from __future__ import annotations

import datetime as dt
from replenish.operators.history import location_plan_history
from replenish.operators.planning import location_plan
from replenish.operators.stock import stock_history


def test_later_sales_and_reports_change_nothing(spark):
    """Made-up sales and reports of one product over three months."""
    line = lambda day, units: (day, "OUD", "Shop", units, "f")
    sales = [line(dt.date(2025, 1, d), 2.0) for d in range(1, 30, 4)] + [line(dt.date(2025, 2, 20), 90.0), line(dt.date(2025, 3, 31), 5.0)]
    reports = [(dt.date(2025, 1, 30), "OUD", "Shop", 7.0, dt.date(2025, 3, 29)), (dt.date(2025, 3, 30), "OUD", "Shop", 1.0, None)]
    names = "sale_date date, product string, location string, quantity double, source_file string"
    stock = "report_date date, product string, location string, current_stock double, valid_to date"
    plan = lambda s, r: {tuple(x) for x in location_plan_history(spark.createDataFrame(s, names), spark.createDataFrame(r, stock)).collect()}
    full = plan(sales, reports)
    assert {(r[0], r[4]) for r in full} == {(dt.date(2025, 1, 31), 7.0), (dt.date(2025, 3, 31), 1.0)}
    early = plan([*sales[:8], line(dt.date(2025, 2, 1), 1.0)], [(*reports[0][:4], None)])
    assert early == {r for r in full if r[0] == dt.date(2025, 1, 31)} and early
    assert plan([], reports) == set()
