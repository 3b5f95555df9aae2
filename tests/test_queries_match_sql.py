"""Every job with a DuckDB statement of its result returns exactly those rows."""

from __future__ import annotations

import os

import pytest

from replenish.plans import duckdb_sql as sql
from replenish.plans import jobs
from tests.conftest import duckdb_over
from tests.helpers import same_rows

CASES = {
    "sales_date_bounds": (jobs.run_sales_date_bounds, sql.SALES_DATE_BOUNDS_SQL),
    "ledger_scan": (jobs.run_ledger_scan, sql.LEDGER_SCAN_SQL),
    "ledger_high_water_mark": (jobs.run_ledger_high_water_mark, sql.LEDGER_HIGH_WATER_MARK_SQL),
    "ingest_rejects": (jobs.run_ingest_rejects, sql.INGEST_REJECTS_SQL),
    "load_audit": (jobs.run_load_audit, sql.LOAD_AUDIT_SQL),
    "load_stock": (jobs.run_load_stock, sql.LOAD_STOCK_SQL),
    "stock_rejects": (jobs.run_stock_rejects, sql.STOCK_REJECTS_SQL),
    "profile_sales": (jobs.run_profile_sales, sql.PROFILE_SALES_SQL),
    "profile_stock": (jobs.run_profile_stock, sql.PROFILE_STOCK_SQL),
    "classify_demand": (jobs.run_classify_demand, sql.CLASSIFY_DEMAND_SQL),
    "category_counts": (jobs.run_category_counts, sql.CATEGORY_COUNTS_SQL),
    "seasonal_avg_monthly": (jobs.run_seasonal_avg_monthly, sql.SEASONAL_AVG_MONTHLY_SQL),
    "seasonal_forward_avg": (jobs.run_seasonal_forward_avg, sql.SEASONAL_FORWARD_AVG_SQL),
    "exclude_keywords": (jobs.run_exclude_keywords, sql.EXCLUDE_KEYWORDS_SQL),
    "match_stock_history": (jobs.run_match_stock_history, sql.MATCH_STOCK_HISTORY_SQL),
    "forecast_routing": (jobs.run_forecast_routing, sql.FORECAST_ROUTING_SQL),
    "holiday_calendar": (jobs.run_holiday_calendar, sql.HOLIDAY_CALENDAR_SQL),
    "stock_throughput": (jobs.run_stock_throughput, sql.STOCK_THROUGHPUT_SQL),
    "top_products": (jobs.run_top_products, sql.TOP_PRODUCTS_SQL),
    "lead_time_forecast": (jobs.run_lead_time_forecast, sql.LEAD_TIME_FORECAST_SQL),
    "forecast_totals": (jobs.run_forecast_totals, sql.FORECAST_TOTALS_SQL),
    "complete_forecast": (jobs.run_complete_forecast, sql.COMPLETE_FORECAST_SQL),
    "zero_fill_demand": (jobs.run_zero_fill_demand, sql.ZERO_FILL_DEMAND_SQL),
    "order_series": (jobs.run_order_series, sql.ORDER_SERIES_SQL),
    "series_id": (jobs.run_series_id, sql.SERIES_ID_SQL),
    "forecast_croston": (jobs.run_forecast_croston, sql.FORECAST_CROSTON_SQL),
    "location_plan": (jobs.run_location_plan, sql.LOCATION_PLAN_SQL),
    "location_plan_recent90": (jobs.run_location_plan_recent90, sql.LOCATION_PLAN_RECENT90_SQL),
    "hub_order": (jobs.run_hub_order, sql.HUB_ORDER_SQL),
    "hub_order_net_once": (jobs.run_hub_order_net_once, sql.HUB_ORDER_NET_ONCE_SQL),
    "hub_order_signed": (jobs.run_hub_order_signed, sql.HUB_ORDER_SIGNED_SQL),
    "hub_order_croston": (jobs.run_hub_order_croston, sql.HUB_ORDER_CROSTON_SQL),
    "system_requirement": (jobs.run_system_requirement, sql.SYSTEM_REQUIREMENT_SQL),
    "order_summary": (jobs.run_order_summary, sql.ORDER_SUMMARY_SQL),
    "sort_plan": (jobs.run_sort_plan, sql.SORT_PLAN_SQL),
    "orders_csv": (jobs.run_orders_csv, sql.ORDERS_CSV_SQL),
    "buffer_plan": (jobs.run_buffer_plan, sql.BUFFER_PLAN_SQL),
    "intermittent_plan": (jobs.run_intermittent_plan, sql.INTERMITTENT_PLAN_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    job, statement = CASES[name]
    df = job(spark, sf001)
    rel = duckdb_over(sf001).sql(statement)
    assert df.columns == rel.columns
    ok, detail = same_rows([tuple(r) for r in df.collect()], [tuple(r) for r in rel.fetchall()])
    assert ok, detail


@pytest.mark.parametrize(
    "name",
    ["hub_order", "buffer_plan", "intermittent_plan", "ingest_rejects", "stock_rejects", "lead_time_forecast", "forecast_totals"],
)
def test_matches_sql_on_odd_tables(spark, data_dir, name):
    """The copy with nulls, repeated rows and repeated keys gives the same rows too."""
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables next to the test data")
    job, statement = CASES[name]
    df = job(spark, root)
    rel = duckdb_over(root).sql(statement)
    ok, detail = same_rows([tuple(r) for r in df.collect()], [tuple(r) for r in rel.fetchall()])
    assert ok, detail
