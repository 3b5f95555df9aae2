"""Declared schemas of the input exports and of every table the jobs write.

Nothing is inferred: a scan with a declared schema skips footer sampling and a
missing column fails early instead of turning into nulls downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


ENTRY = _s(
    ("stock_item_name", StringType()),
    ("actual_qty", StringType()),
    ("billed_qty", StringType()),
    ("rate", StringType()),
    ("amount", StringType()),
    ("godowns", ArrayType(StringType())),
)

VOUCHERS = _s(
    ("voucher_id", LongType()),
    ("source_file", StringType()),
    ("voucher_type", StringType()),
    ("voucher_number", StringType()),
    ("voucher_date", StringType()),
    ("party_name", StringType()),
    ("cost_centre", StringType()),
    ("entries", ArrayType(ENTRY)),
    ("exported_at", TimestampType()),
)

SALES_FILES = _s(
    ("file_id", LongType()),
    ("file_name", StringType()),
    ("content", BinaryType()),
    ("received_at", TimestampType()),
)

STOCK_EXPORTS = _s(
    ("export_id", LongType()),
    ("file_name", StringType()),
    ("godown_name", StringType()),
    ("from_date", StringType()),
    ("to_date", StringType()),
    ("item_names", ArrayType(StringType())),
    ("closing_qtys", ArrayType(StringType())),
    ("exported_at", TimestampType()),
)

STOCK_HISTORY = _s(
    ("history_id", LongType()),
    ("file_name", StringType()),
    ("report_date", DateType()),
    ("item_names", ArrayType(StringType())),
    ("closing_qtys", ArrayType(StringType())),
    ("exported_at", TimestampType()),
)

PLANNER_FORECASTS = _s(
    ("forecast_id", LongType()),
    ("product", StringType()),
    ("location", StringType()),
    ("ds", DateType()),
    ("yhat", DoubleType()),
    ("model", StringType()),
)

HOLIDAYS = _s(
    ("holiday", StringType()),
    ("ds", DateType()),
    ("lower_window", IntegerType()),
    ("upper_window", IntegerType()),
)

INPUT_SCHEMAS = {
    "vouchers": VOUCHERS,
    "sales_files": SALES_FILES,
    "stock_exports": STOCK_EXPORTS,
    "stock_history": STOCK_HISTORY,
    "planner_forecasts": PLANNER_FORECASTS,
    "holidays": HOLIDAYS,
}

# Vouchers parsed from raw export files, before line extraction.
SCANNED_ENTRY = _s(
    ("stock_item_name", StringType()),
    ("actual_qty", StringType()),
    ("godowns", ArrayType(StringType())),
)

SCANNED_VOUCHERS = _s(
    ("source_file", StringType()),
    ("position", IntegerType()),
    ("voucher_date", StringType()),
    ("cost_centre", StringType()),
    ("entries", ArrayType(SCANNED_ENTRY)),
)

LEDGER = _s(
    ("sale_date", DateType()),
    ("product", StringType()),
    ("location", StringType()),
    ("quantity", DoubleType()),
    ("source_file", StringType()),
    ("loaded_at", TimestampType()),
)

STOCK = _s(
    ("product", StringType()),
    ("location", StringType()),
    ("current_stock", DoubleType()),
)

LOCATION_PLAN = _s(
    ("product", StringType()),
    ("location", StringType()),
    ("category", StringType()),
    ("current_stock", DoubleType()),
    ("inventory_position", DoubleType()),
    ("avg_daily_sales", DoubleType()),
    ("lead_time_demand", DoubleType()),
    ("safety_stock", DoubleType()),
    ("reorder_point", DoubleType()),
    ("ideal_order_qty", DoubleType()),
    ("multiplier", DoubleType()),
    ("annual_sales", DoubleType()),
    ("recent_sales", DoubleType()),
    ("annualized_recent", DoubleType()),
    ("seasonal_avg_monthly", DoubleType()),
)

HUB_ORDER = _s(
    ("product", StringType()),
    ("location", StringType()),
    ("category", StringType()),
    ("current_stock", DoubleType()),
    ("inventory_position", DoubleType()),
    ("total_system_ideal_requirement", DoubleType()),
    ("avg_daily_sales", DoubleType()),
    ("reorder_point", DoubleType()),
    ("reorder_qty", LongType()),
    ("lead_time_demand", DoubleType()),
    ("safety_stock", DoubleType()),
    ("multiplier", DoubleType()),
    ("annual_sales", DoubleType()),
)

REJECTS = _s(
    ("voucher_id", LongType()),
    ("entry", IntegerType()),
    ("source_file", StringType()),
    ("reason", StringType()),
    ("raw_value", StringType()),
)

MONEY = DecimalType(18, 2)

