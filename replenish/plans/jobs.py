"""Runnable jobs over a folder of exported tables.

Every job takes a Spark session and the folder holding ``vouchers.parquet``,
``stock_exports.parquet``, ``planner_forecasts.parquet``, ``sales_files.parquet``
and ``holidays.parquet``, and returns a DataFrame. Jobs that publish a table
(ledger, stock, plans, orders) write it to a run folder under the session's
checkpoint folder and return what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.config import DEFAULT_POLICY, Policy
from replenish.operators import forecast as fc
from replenish.operators.backtest import forecast_backtest, tune_seasonal
from replenish.operators import planning, reports
from replenish.operators.croston import croston_totals, forecast_croston
from replenish.operators.features import (
    KEY,
    sales_bounds,
    seasonal_avg_monthly,
    seasonal_forward_avg,
)
from replenish.operators.history import location_plan_history
from replenish.operators.ingest import conform_sales, double_counted_units, ingest_lines, ingest_rejects, repeated_vouchers, run_rejects, salvaged_lines
from replenish.operators.seasonal import forecast_seasonal, forecast_seasonal_daily
from replenish.operators.simulation import policy_simulation
from replenish.operators.stock import load_stock, stock_history, stock_rejects
from replenish.plans.ledger import high_water_mark, ledger_scan, read_ledger, write_ledger
from replenish.plans.orders import read_orders_csv, write_orders_csv
from replenish.plans.workspace import Workspace
from replenish.sources import tables
from replenish.sources.raw_files import write_raw_files
from replenish.sources.xml_exports import damaged_vouchers, file_report, parsed_exports, report_of, scan_sales_xml, vouchers_of
from replenish.streaming.incremental import run_until_caught_up
from replenish.streaming.live_totals import daily_totals, start_live_totals


def _lines(spark: SparkSession, root: str, signed: bool = False, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return ingest_lines(tables.vouchers(spark, root), signed=signed, policy=policy)


def _stock(spark: SparkSession, root: str) -> DataFrame:
    return load_stock(tables.stock_exports(spark, root))


def _materialized_sales(ws: Workspace, root: str, signed: bool = False, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Clean sales lines written once, so that the anchor, the period spans and
    the per-key features all read the compact table instead of re-parsing vouchers."""
    return ws.save(_lines(ws.spark, root, signed, policy), "sales_lines_signed" if signed else "sales_lines")


# Ingest -------------------------------------------------------------------


def ingest_to_ledger(
    spark: SparkSession, root: str, signed: bool = False, policy: Policy = DEFAULT_POLICY
) -> Workspace:
    """Vouchers → ledger table and, for the
    unsigned ledger, a rejects table, in a new run folder."""
    ws = Workspace.new(spark, "ingest_sales_signed" if signed else "ingest_sales")
    vouchers = tables.vouchers(spark, root)
    lines = ingest_lines(vouchers, signed=signed, policy=policy)
    write_ledger(lines, vouchers, ws.path("ledger"))
    if not signed:
        ws.save(ingest_rejects(vouchers), "ingest_rejects")
    return ws


def run_ingest_sales(spark: SparkSession, root: str, signed: bool = False, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The ledger as written by :func:`ingest_to_ledger`."""
    ws = ingest_to_ledger(spark, root, signed, policy)
    return read_ledger(spark, ws.path("ledger"))


def run_ingest_sales_signed(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return run_ingest_sales(spark, root, signed=True, policy=policy)


def run_scan_sales_xml(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Vouchers read from the raw export files, one row per complete voucher."""
    scanned = scan_sales_xml(tables.sales_files(spark, root), policy.sales_file_glob)
    return scanned.drop("voucher_type")


def ingest_files_to_ledger(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> Workspace:
    """Raw export files → ledger, tolerating damaged files, plus a per-file report
    of encodings, vouchers found, corrupt vouchers and cut-off or unreadable files."""
    ws = Workspace.new(spark, "ingest_sales_files")
    # Each file is decoded and parsed once; the report and the ledger both read
    # the written result.
    parsed = ws.save(parsed_exports(tables.sales_files(spark, root), policy.sales_file_glob), "parsed_exports")
    ws.save(report_of(parsed), "file_report")
    vouchers = vouchers_of(parsed)
    lines = ingest_lines(vouchers, policy=policy)
    write_ledger(lines, parsed, ws.path("ledger"))
    return ws


def run_ingest_sales_files(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The ledger loaded from raw export files."""
    ws = ingest_files_to_ledger(spark, root, policy)
    return read_ledger(spark, ws.path("ledger"))


def run_ingest_incremental(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Exports arrive in a landing folder in two waves; the stream loads each wave's new
    files, stops, and goes on from its checkpoint. Returns the ledger."""
    ws = Workspace.new(spark, "ingest_incremental")
    landing, ledger = ws.path("landing"), ws.path("ledger")
    files = tables.sales_files(spark, root)
    # The median is one number, so no task or driver ever holds the files of a wave.
    median = files.agg(F.percentile_approx("file_id", 0.5)).scalar()
    for wave in (F.col("file_id") <= median, F.col("file_id") > median):
        write_raw_files(files.where(wave), landing)
        run_until_caught_up(spark, landing, ledger, ws.path("checkpoint"), policy)
    return read_ledger(spark, ledger)


def run_live_sales_totals(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Daily totals kept up to date, with ledger, rejects and audit, by a stream over the
    table of export files."""
    ws = Workspace.new(spark, "live_sales_totals")
    start_live_totals(tables.sales_file_stream(spark, root), ws.path("tables"), ws.path("checkpoint"), policy).awaitTermination()
    return daily_totals(spark, ws.path("tables"))


def run_ingest_file_report(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per raw export file matching the sales glob: encoding, size, complete and
    corrupt vouchers, and whether it was cut off or held no voucher. A damaged
    file is reported here instead of failing the load."""
    return file_report(tables.sales_files(spark, root), policy.sales_file_glob)


def run_ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    return ingest_rejects(tables.vouchers(spark, root))


def run_run_rejects(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Everything that a run over raw sales files and stock exports drops or reads
    differently than written, written as one table."""
    ws = Workspace.new(spark, "run_rejects")
    parsed = ws.save(parsed_exports(tables.sales_files(spark, root), policy.sales_file_glob), "parsed_exports")
    problems = stock_rejects(tables.stock_exports(spark, root))
    return ws.save(run_rejects(vouchers_of(parsed, "file_id"), problems), "run_rejects")


def run_salvage_vouchers(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The intact sales lines of damaged vouchers in the raw export files, which the
    ledger leaves out: to be checked and entered by hand."""
    parsed = parsed_exports(tables.sales_files(spark, root), policy.sales_file_glob)
    return salvaged_lines(damaged_vouchers(parsed, "file_id"))


def run_double_counted_vouchers(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Vouchers that reached the ledger through several export files, and the units
    they add to sales that never happened."""
    ws = Workspace.new(spark, "double_counted_vouchers")
    return double_counted_units(ws.save(repeated_vouchers(tables.vouchers(spark, root)), "repeated"), policy)


def run_load_audit(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Loads all vouchers into a new, empty ledger and reports the load."""
    from replenish.plans.audit import load_with_audit

    ws = Workspace.new(spark, "load_audit")
    return load_with_audit(spark, tables.vouchers(spark, root), ws.path("ledger"), policy)


def run_ledger_scan(
    spark: SparkSession,
    root: str,
    start_date: dt.date | str | None = "2024-01-01",
    end_date: dt.date | str | None = "2024-12-31",
) -> DataFrame:
    """Ledger rows of 2024 (by default), read from a freshly written ledger."""
    ws = ingest_to_ledger(spark, root)
    return ledger_scan(spark, ws.path("ledger"), start_date, end_date)


def run_ledger_high_water_mark(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return high_water_mark(run_ingest_sales(spark, root, policy=policy))


def run_sales_date_bounds(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return sales_bounds(_lines(spark, root, policy=policy)).select(
        F.col("lines").cast("bigint"), "first_date", "anchor"
    )


# Stock --------------------------------------------------------------------


def run_load_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stock exports → stock table, plus a table of export problems."""
    ws = Workspace.new(spark, "load_stock")
    exports = tables.stock_exports(spark, root)
    ws.save(stock_rejects(exports), "stock_rejects")
    return ws.save(load_stock(exports), "stock")


def run_stock_rejects(spark: SparkSession, root: str) -> DataFrame:
    return stock_rejects(tables.stock_exports(spark, root))


def run_stock_exports_history(spark: SparkSession, root: str) -> DataFrame:
    """Stock per key and report date, with the last day on which each report holds."""
    return stock_history(tables.stock_history(spark, root))


# Features and classes -----------------------------------------------------


CLASS_COLUMNS = (*KEY, "annual_sales", "recent_sales", "annualized_recent", "seasonal_avg_monthly", "category", "multiplier")


def run_classify_demand(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    ws = Workspace.new(spark, "classify_demand")
    sales = _materialized_sales(ws, root, policy=policy)
    return planning.demand_classes(sales, _stock(spark, root), policy).select(*CLASS_COLUMNS)


def run_classify_own_sales(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Demand classes from a company's own order tables (``lineitem``, ``part``,
    ``supplier``, ``nation``) instead of accounting exports."""
    ws = Workspace.new(spark, "classify_own_sales")
    sales = ws.save(conform_sales(tables.order_line_sales(spark, root)), "sales_lines")
    return planning.demand_classes(sales, policy=policy).select(*CLASS_COLUMNS)


def run_category_counts(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return reports.category_counts(run_classify_demand(spark, root, policy))


def run_seasonal_avg_monthly(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    ws = Workspace.new(spark, "seasonal_avg_monthly")
    return seasonal_avg_monthly(_materialized_sales(ws, root, policy=policy), policy)


def run_seasonal_forward_avg(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return seasonal_forward_avg(_lines(spark, root, policy=policy), KEY, policy)


# Forecast preparation -----------------------------------------------------


def run_lead_time_forecast(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return fc.lead_time_forecast(tables.planner_forecasts(spark, root), policy)


def run_forecast_totals(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return fc.forecast_totals(tables.planner_forecasts(spark, root), policy)


def run_exclude_keywords(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return fc.exclude_keywords(_stock(spark, root), policy)


def run_match_stock_history(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return fc.match_stock_history(_stock(spark, root), _lines(spark, root, policy=policy))


def run_forecast_routing(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return fc.forecast_routing(_stock(spark, root), _lines(spark, root, policy=policy), policy)


def run_complete_forecast(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    routing = fc.forecast_routing(_stock(spark, root), _lines(spark, root, policy=policy), policy)
    return fc.complete_forecast(routing, fc.lead_time_forecast(tables.planner_forecasts(spark, root), policy), policy)


def run_holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    return fc.holiday_calendar(tables.holidays(spark, root))


def run_zero_fill_demand(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    ws = Workspace.new(spark, "zero_fill_demand")
    return fc.zero_fill_demand(_stock(spark, root), _materialized_sales(ws, root, policy=policy))


def run_order_series(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    ws = Workspace.new(spark, "order_series")
    return fc.order_series(_materialized_sales(ws, root, policy=policy))


def run_series_id(spark: SparkSession, root: str) -> DataFrame:
    return fc.series_id(_stock(spark, root))


def run_forecast_croston(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    ws = Workspace.new(spark, "forecast_croston")
    return forecast_croston(_stock(spark, root), _materialized_sales(ws, root, policy=policy), policy)


def run_forecast_seasonal(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One seasonal-model lead-time forecast per stocked key, with its route."""
    ws = Workspace.new(spark, "forecast_seasonal")
    sales = _materialized_sales(ws, root, policy=policy)
    stock = ws.save(_stock(spark, root), "stock")
    return ws.save(forecast_seasonal(sales, stock, tables.holidays(spark, root), policy), "forecast")


def run_forecast_seasonal_daily(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Daily seasonal-model predictions after each fitted key's last sale, fitted on sales lines."""
    ws = Workspace.new(spark, "forecast_seasonal_daily")
    sales = _materialized_sales(ws, root, policy=policy)
    return forecast_seasonal_daily(sales, _stock(spark, root), tables.holidays(spark, root), policy, grain="line")


def run_forecast_seasonal_daily_grain(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Daily seasonal-model predictions from the common origin, fitted on daily totals with zero days."""
    ws = Workspace.new(spark, "forecast_seasonal_daily_grain")
    sales = _materialized_sales(ws, root, policy=policy)
    return forecast_seasonal_daily(sales, _stock(spark, root), tables.holidays(spark, root), policy, grain="daily")


def run_forecast_backtest(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Held-out accuracy of the seasonal and Croston models over the last lead
    time before the anchor, per stocked key and model."""
    ws = Workspace.new(spark, "forecast_backtest")
    sales = _materialized_sales(ws, root, policy=policy)
    stock = ws.save(_stock(spark, root), "stock")
    return ws.save(forecast_backtest(sales, stock, tables.holidays(spark, root), policy), "backtest")


def run_tune_seasonal_settings(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How well the seasonal model does under each combination of its settings on the
    last lead time before the anchor, and which one to use."""
    ws = Workspace.new(spark, "tune_seasonal_settings")
    sales = _materialized_sales(ws, root, policy=policy)
    stock = ws.save(_stock(spark, root), "stock")
    return ws.save(tune_seasonal(sales, stock, tables.holidays(spark, root), policy), "settings")


# Plans and orders ---------------------------------------------------------


def _plan(
    spark: SparkSession,
    root: str,
    ws: Workspace,
    policy: Policy = DEFAULT_POLICY,
    recent_days: int | None = None,
    signed: bool = False,
    forecast: DataFrame | None = None,
) -> DataFrame:
    sales = _materialized_sales(ws, root, signed=signed, policy=policy)
    stock = ws.save(_stock(spark, root), "stock")
    if forecast is None:
        forecast = fc.lead_time_forecast(tables.planner_forecasts(spark, root), policy)
    plan = planning.location_plan(sales, stock, forecast, policy, recent_days)
    return ws.save(plan, "location_plan")


def run_location_plan(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Reorder-point plan for every stocked key, written as a table."""
    return _plan(spark, root, Workspace.new(spark, "location_plan"), policy)


def run_location_plan_history(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Location plans as of every past month end with a stock report, written as one table."""
    ws = Workspace.new(spark, "location_plan_history")
    sales = _materialized_sales(ws, root, policy=policy)
    reports = ws.save(stock_history(tables.stock_history(spark, root)), "stock_history")
    return ws.save(location_plan_history(sales, reports, policy), "location_plan_history")


def run_policy_simulation(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What each replenishment policy would have ordered, served and lost since the first
    stock reports."""
    ws = Workspace.new(spark, "policy_simulation")
    sales = _materialized_sales(ws, root, policy=policy)
    reports = ws.save(stock_history(tables.stock_history(spark, root)), "stock_history")
    return ws.save(policy_simulation(sales, reports, policy), "policy_simulation")


def run_location_plan_recent90(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    plan = _plan(spark, root, Workspace.new(spark, "location_plan_recent90"), policy, recent_days=90)
    return plan.select(
        *KEY,
        "category",
        "annual_sales",
        "recent_sales",
        "annualized_recent",
        "safety_stock",
        "ideal_order_qty",
    )


def run_hub_order(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The hub's purchase order, written as a table."""
    ws = Workspace.new(spark, "hub_order")
    plan = _plan(spark, root, ws, policy)
    return ws.save(planning.hub_order(plan, policy), "hub_order")


def run_hub_order_net_once(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    ws = Workspace.new(spark, "hub_order_net_once")
    order = planning.hub_order(_plan(spark, root, ws, policy), policy, net_once=True)
    return ws.save(order, "hub_order").select(
        "product", "category", "inventory_position", "total_system_ideal_requirement", "reorder_point", "reorder_qty"
    )


def run_hub_order_signed(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    ws = Workspace.new(spark, "hub_order_signed")
    order = planning.hub_order(_plan(spark, root, ws, policy, signed=True), policy)
    return ws.save(order, "hub_order").select(
        "product", "category", "inventory_position", "total_system_ideal_requirement", "annual_sales", "reorder_qty"
    )


def run_hub_order_croston(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    ws = Workspace.new(spark, "hub_order_croston")
    sales = _materialized_sales(ws, root, policy=policy)
    stock = ws.save(_stock(spark, root), "stock")
    totals = croston_totals(stock, sales, policy).select(*KEY, F.col("lead_time_qty").alias("forecast_qty"))
    plan = ws.save(planning.location_plan(sales, stock, totals, policy), "location_plan")
    return ws.save(planning.hub_order(plan, policy), "hub_order").select(
        "product", "category", "inventory_position", "total_system_ideal_requirement", "lead_time_demand", "reorder_qty"
    )


def run_orders_csv(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Writes the hub order file and returns it as read back."""
    ws = Workspace.new(spark, "orders_csv")
    order = planning.hub_order(_plan(spark, root, ws, policy), policy)
    write_orders_csv(order, ws.path("orders"))
    back = read_orders_csv(spark, ws.path("orders"), list(planning.HUB_ORDER_COLUMNS))
    return back.select("position", "product", "category", "reorder_qty", "total_system_ideal_requirement")


def run_replenishment(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY, ledger: str | None = None) -> DataFrame:
    """The scheduled run: load the voucher table and the raw export files into the ledger,
    load stock, forecast every stocked key with the seasonal model, plan every location,
    net the hub order and write the order file. Returns the order.

    ``ledger`` is the path of the ledger to add to, where earlier exports stay; without it the
    run starts a new one. What the run drops, and the state of each export file, are written
    beside its other tables. The model is fitted on daily totals: fitted on single lines it
    would expect one line a day of even the rarest seller."""
    ws = Workspace.new(spark, "replenishment_run")
    ledger = ledger or ws.path("ledger")
    vouchers, exports = tables.vouchers(spark, root), tables.stock_exports(spark, root)
    write_ledger(ingest_lines(vouchers, policy=policy), vouchers, ledger)
    ws.save(ingest_rejects(vouchers), "voucher_rejects")

    parsed = ws.save(parsed_exports(tables.sales_files(spark, root), policy.sales_file_glob), "parsed_exports")
    write_ledger(ingest_lines(vouchers_of(parsed), policy=policy), parsed, ledger)
    ws.save(report_of(parsed), "file_report")
    ws.save(run_rejects(vouchers_of(parsed, "file_id"), stock_rejects(exports)), "file_rejects")

    sales = read_ledger(spark, ledger)
    stock = ws.save(load_stock(exports), "stock")
    forecast = ws.save(forecast_seasonal(sales, stock, tables.holidays(spark, root), policy, grain="daily"), "forecast")
    plan = ws.save(planning.location_plan(sales, stock, forecast, policy), "location_plan")
    order = ws.save(planning.hub_order(plan, policy), "hub_order")
    write_orders_csv(order, ws.path("orders"))
    return order


def run_system_requirement(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return planning.system_requirement(_plan(spark, root, Workspace.new(spark, "system_requirement"), policy))


def run_order_summary(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return reports.order_summary(run_hub_order(spark, root, policy))


def run_sort_plan(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return reports.sort_plan(_plan(spark, root, Workspace.new(spark, "sort_plan"), policy))


def run_buffer_plan(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Buffer policy plan, written as a table."""
    ws = Workspace.new(spark, "buffer_plan")
    sales = _materialized_sales(ws, root, policy=policy)
    totals = fc.forecast_totals(tables.planner_forecasts(spark, root), policy)
    plan = planning.buffer_plan(sales, _stock(spark, root), totals, policy)
    return ws.save(plan, "buffer_plan")


def run_intermittent_plan(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Intermittent policy plan on Croston forecasts, written as a table."""
    ws = Workspace.new(spark, "intermittent_plan")
    sales = _materialized_sales(ws, root, policy=policy)
    stock = ws.save(_stock(spark, root), "stock")
    plan = planning.intermittent_plan(sales, stock, croston_totals(stock, sales, policy), policy)
    return ws.save(plan, "intermittent_plan")


# Reports ------------------------------------------------------------------


def run_top_products(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return reports.top_products(_lines(spark, root, policy=policy))


def run_stock_throughput(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return reports.stock_throughput(_lines(spark, root, policy=policy), _stock(spark, root))


def run_profile_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.profile_vouchers(tables.vouchers(spark, root, spread_rows=False))


def run_profile_stock(spark: SparkSession, root: str) -> DataFrame:
    return reports.profile_stock(_stock(spark, root))
