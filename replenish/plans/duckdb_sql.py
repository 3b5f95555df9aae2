"""The jobs' results stated as DuckDB SQL over the raw tables.

Each constant is one SELECT over the input tables registered as views under
their own names (``vouchers``, ``stock_exports``, ``planner_forecasts``,
``holidays``). The tests run them next to the Spark jobs and compare rows.
They are written independently of the Spark code, from the rules alone, and
keep the same order of floating-point operations wherever the rules fix it.
"""

from __future__ import annotations

from replenish.config import DEFAULT_POLICY as P

# Python's white space, as an RE2 class body (same set as the Spark helpers).
_WS = r"\t-\r\x{1C}-\x{1F}\x{85}\p{Z}"
_NON_NAME = r"[^\p{L}\p{N}_" + _WS + r"-]"
_NUM = r"([0-9]+\.?[0-9]*|\.[0-9]+)"
_SNUM = r"(-?)([0-9]+\.?[0-9]*|\.[0-9]+)"
_STOCK_NUM = r"(-?[0-9]+\.?[0-9]*)"
_FIX = "1000000e0"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{_WS}]+|[{_WS}]+\\z', '', 'g')"


def _title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)', 1), "
        "lambda r: upper(r[1]) || lower(r[2:])), '')"
    )


def _product_text(x: str) -> str:
    return f"upper({_strip(f"replace(regexp_replace({x}, '{_NON_NAME}', '', 'g'), '_', ' ')")})"


def _product(x: str) -> str:
    return f"coalesce(nullif({_product_text(x)}, ''), 'Unknown_Product')"


def _location(x: str) -> str:
    return f"coalesce(nullif({_title(_strip(f"replace(replace({x}, '.xml', ''), '_', ' ')"))}, ''), 'Unknown_Godown')"


def _date(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') AND strftime(try_strptime({x}, '%Y%m%d'), '%Y%m%d') = {x} "
        f"THEN try_strptime({x}, '%Y%m%d')::DATE END"
    )


def _qty(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '{_NUM}') THEN TRY_CAST(regexp_extract({x}, '{_NUM}', 1) AS DOUBLE) END"


def _signed_qty(x: str, vtype: str) -> str:
    value = f"TRY_CAST(regexp_extract({x}, '{_SNUM}', 2) AS DOUBLE)"
    return (
        f"CASE WHEN regexp_matches({x}, '{_SNUM}') THEN CASE WHEN regexp_extract({x}, '{_SNUM}', 1) = '-' "
        f"OR {vtype} = 'Credit Note' THEN -{value} ELSE {value} END END"
    )


def _fixed_sum(x: str, cond: str = "TRUE") -> str:
    return f"coalesce(SUM(CASE WHEN {cond} THEN CAST(round_even({x} * {_FIX}, 0) AS BIGINT) END), 0)::DOUBLE / {_FIX}"


def _double_sum(x: str) -> str:
    """Exact sum of doubles: whole parts plus fractions counted in 2**-60,
    split in two 30-bit halves; +inf and -inf as in IEEE arithmetic."""
    fin = f"(CASE WHEN isfinite({x}) THEN {x} END)"
    whole = f"floor({fin})"
    units = f"CAST(round_even(({fin} - {whole}) * 1152921504606846976.0, 0) AS BIGINT)"
    total = (
        f"(SUM(CAST({whole} AS BIGINT))::DOUBLE + (SUM({units} >> 30)::DOUBLE * 9.313225746154785e-10"
        f" + SUM({units} & 1073741823)::DOUBLE * 8.673617379884035e-19))"
    )
    pos = f"count(*) FILTER (WHERE {x} = 'inf'::DOUBLE) > 0"
    neg = f"count(*) FILTER (WHERE {x} = '-inf'::DOUBLE) > 0"
    return f"(CASE WHEN {pos} AND {neg} THEN 'nan'::DOUBLE WHEN {pos} THEN 'inf'::DOUBLE WHEN {neg} THEN '-inf'::DOUBLE ELSE {total} END)"


def _r(x: str, d: int) -> str:
    if d == 0:
        return f"round_even({x}, 0)"
    f = f"{10**d}e0"
    return f"round_even({x} * {f}, 0) / {f}"


ENTRIES = f"""
entries AS (
  SELECT voucher_id, source_file, voucher_type, voucher_date, {_date("voucher_date")} AS sale_date,
         e.stock_item_name AS stock_item_name, e.actual_qty AS actual_qty, entry,
         coalesce(list_filter(e.godowns, lambda g: length(g) > 0)[1],
                  CASE WHEN length(cost_centre) > 0 THEN cost_centre END) AS raw_location
  FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS entry FROM vouchers)
)"""


def _lines_cte(name: str = "lines", signed: bool = False) -> str:
    q = _signed_qty("actual_qty", "voucher_type") if signed else _qty("actual_qty")
    valid = "q IS NOT NULL AND q <> 0" if signed else "q > 0"
    return f"""
{name}_raw AS (
  SELECT sale_date, {_product("stock_item_name")} AS product, {_location("raw_location")} AS location,
         {q} AS q, source_file
  FROM entries WHERE sale_date IS NOT NULL
),
{name} AS (
  SELECT DISTINCT sale_date, product, location, q AS quantity, source_file FROM {name}_raw WHERE {valid}
)"""


STOCK = f"""
stock_pairs AS (
  SELECT export_id, file_name,
         {_location(r"regexp_replace(file_name, '(?s)^(.*)\.xml', '\1')")} AS location,
         unnest(item_names[1:n]) AS raw_name, unnest(closing_qtys[1:n]) AS raw_qty,
         generate_subscripts(item_names[1:n], 1) AS position
  FROM (SELECT *, least(len(item_names), len(closing_qtys)) AS n FROM stock_exports)
),
stock AS (
  SELECT {_product("raw_name")} AS product, location,
         {_fixed_sum(f"CASE WHEN regexp_matches(raw_qty, '{_STOCK_NUM}') THEN greatest(TRY_CAST(regexp_extract(raw_qty, '{_STOCK_NUM}', 1) AS DOUBLE), 0.0) ELSE 0.0 END")} AS current_stock
  FROM stock_pairs GROUP BY 1, 2
)"""

FORECAST = f"""
conformed AS (
  SELECT upper({_strip("product")}) AS product, {_title(_strip("location"))} AS location, ds, yhat
  FROM planner_forecasts
),
lead_time AS (
  SELECT product, location,
         CASE WHEN round_even(t, 0) = 0 THEN 0.0 ELSE greatest(round_even(t, 0), {P.moq}e0) END AS forecast_qty
  FROM (SELECT product, location,
               {_double_sum("greatest(coalesce(CASE WHEN isfinite(yhat) OR isinf(yhat) THEN yhat END, 0.0), 0.0)")} AS t
        FROM conformed GROUP BY 1, 2)
),
totals AS (
  SELECT product, location,
         CASE WHEN t IS NULL OR t <= 0 THEN {P.moq}e0 ELSE t END AS forecast_qty
  FROM (SELECT product, location, {_double_sum("yhat")} AS t FROM conformed GROUP BY 1, 2)
)"""


def _trailing(src: str, name: str, recent_days: int) -> str:
    """Annual, recent and trailing seasonal features per key of ``src``."""
    per = []
    span = []
    for k in P.seasonal_years_back:
        end = f"(anchor - INTERVAL {k} YEAR)::DATE"
        start = f"greatest((({end}) - INTERVAL {P.seasonal_period_months} MONTH + INTERVAL 1 DAY)::DATE, date_trunc('year', {end})::DATE)"
        inside = f"(sale_date >= {start} AND sale_date <= {end})"
        per.append(f"{_fixed_sum('quantity', inside)} AS units_{k}, count(*) FILTER (WHERE {inside}) AS lines_{k}")
        span.append(f"max(CASE WHEN {inside} THEN sale_date END) - min(CASE WHEN {inside} THEN sale_date END) + 1 AS span_{k}")
    per_sql = ",\n         ".join(per)
    span_sql = ",\n         ".join(span)
    rate = []
    pres = []
    for k in P.seasonal_years_back:
        pres.append(f"(span_{k} IS NOT NULL AND lines_{k} > 0)")
        rate.append(
            f"CASE WHEN {pres[-1]} THEN units_{k} / greatest(1.0::DOUBLE, span_{k}::DOUBLE / {P.month_days}e0) ELSE 0.0 END"
        )
    n = " + ".join(f"CAST({p} AS INTEGER)" for p in pres)
    total = " + ".join(rate)
    return f"""
{name}_bounds AS (SELECT max(sale_date) AS anchor, min(sale_date) AS first_date FROM {src}),
{name}_tagged AS (SELECT s.*, b.anchor FROM {src} s, {name}_bounds b),
{name}_spans AS (
  SELECT {span_sql}
  FROM {name}_tagged
),
{name}_per AS (
  SELECT product, location,
         {_fixed_sum('quantity', '(sale_date > (anchor - INTERVAL 365 DAY)::DATE AND sale_date <= anchor)')} AS annual_sales,
         {_fixed_sum('quantity', f'(sale_date > (anchor - INTERVAL {recent_days} DAY)::DATE AND sale_date <= anchor)')} AS recent_sales,
         {per_sql}
  FROM {name}_tagged GROUP BY 1, 2
),
{name} AS (
  SELECT product, location, annual_sales, recent_sales,
         CASE WHEN ({n}) > 0 THEN ({total}) / ({n}) END AS seasonal_avg_monthly,
         ({n}) AS years_used
  FROM {name}_per, {name}_spans
)"""


def _velocity_case(annual: str, recent: str, annualized: str, seasonal: str) -> str:
    return f"""CASE
    WHEN {annual} + {recent} <= 0 THEN 'New-Product'
    WHEN {annual} <= {P.non_moving_threshold}e0 AND {annualized} <= {P.non_moving_threshold}e0 THEN 'Non-Moving'
    WHEN {annual} > 0 AND {annualized} / {annual} > {P.trending_threshold}e0 THEN 'Trending'
    WHEN {annual} > 0 AND {seasonal} / ({annual} / 12.0::DOUBLE) > {P.seasonal_threshold}e0 THEN 'Seasonal'
    WHEN {annualized} >= {P.ultra_fast_from}e0 THEN 'Ultra-Fast-Moving'
    WHEN {annualized} >= {P.fast_from}e0 THEN 'Fast-Moving'
    WHEN {annualized} >= {P.medium_from}e0 THEN 'Medium-Demand'
    WHEN {annualized} > {P.non_moving_threshold}e0 THEN 'Slow-Moving'
    ELSE 'New-Product' END"""


def _multiplier(cat: str) -> str:
    whens = " ".join(f"WHEN '{c}' THEN {m}e0" for c, m in P.multipliers)
    return f"coalesce(CASE {cat} {whens} END, {dict(P.multipliers)['Default']}e0)"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


def _plan_cte(features: str, forecast: str, recent_days: int = P.recent_window_days) -> str:
    factor = f"CAST('{365.0 / max(1, recent_days)!r}' AS DOUBLE)"
    return f"""
plan_in AS (
  SELECT s.product, s.location, s.current_stock,
         coalesce(f.forecast_qty, 0.0) AS lead_time_demand,
         coalesce(x.annual_sales, 0.0) AS annual_sales, coalesce(x.recent_sales, 0.0) AS recent_sales,
         coalesce(x.seasonal_avg_monthly, 0.0) AS seasonal_avg_monthly,
         coalesce(x.recent_sales, 0.0) * {factor} AS annualized_recent
  FROM stock s LEFT JOIN {features} x USING (product, location) LEFT JOIN {forecast} f USING (product, location)
),
plan_cls AS (
  SELECT *, {_velocity_case('annual_sales', 'recent_sales', 'annualized_recent', 'seasonal_avg_monthly')} AS category
  FROM plan_in
),
plan_raw AS (
  SELECT *, {_multiplier('category')} AS multiplier, greatest(0.0, annualized_recent / 365.0::DOUBLE) AS avg_daily_sales
  FROM plan_cls
),
plan_ss AS (
  SELECT *, CASE WHEN category = 'Non-Moving' THEN 0.0
                 ELSE greatest(0.0, avg_daily_sales * {P.base_safety_days}e0 * multiplier) END AS safety_stock
  FROM plan_raw
),
plan_rop AS (SELECT *, lead_time_demand + safety_stock AS reorder_point, current_stock AS inventory_position FROM plan_ss),
plan AS (
  SELECT product, location, category,
         {_r('current_stock', 2)} AS current_stock, {_r('inventory_position', 2)} AS inventory_position,
         {_r('avg_daily_sales', 3)} AS avg_daily_sales, {_r('lead_time_demand', 2)} AS lead_time_demand,
         {_r('safety_stock', 2)} AS safety_stock, {_r('reorder_point', 2)} AS reorder_point,
         {_r('greatest(0.0, reorder_point - inventory_position)', 2)} AS ideal_order_qty,
         {_r('multiplier', 2)} AS multiplier, {_r('annual_sales', 0)} AS annual_sales,
         {_r('recent_sales', 0)} AS recent_sales, {_r('annualized_recent', 0)} AS annualized_recent,
         {_r('seasonal_avg_monthly', 2)} AS seasonal_avg_monthly
  FROM plan_rop
)"""


def _hub_cte(net_once: bool = False) -> str:
    gap = (
        "coalesce(n.branch_total, 0::DECIMAL(18,2)) + h.reorder_point::DECIMAL(18,2) - h.inventory_position::DECIMAL(18,2)"
        if net_once
        else "coalesce(n.total, 0::DECIMAL(18,2)) - h.inventory_position::DECIMAL(18,2)"
    )
    return f"""
needs AS (
  SELECT product, SUM(ideal_order_qty::DECIMAL(18,2)) AS total,
         SUM(CASE WHEN location <> '{P.hub}' THEN ideal_order_qty::DECIMAL(18,2) END) AS branch_total
  FROM plan GROUP BY product
),
hub_calc AS (
  SELECT h.*, coalesce(n.total, 0::DECIMAL(18,2)) AS total_dec, {gap} AS gap
  FROM plan h LEFT JOIN needs n USING (product)
  WHERE h.location = '{P.hub}'
),
hub AS (
  SELECT product, location, category, current_stock, inventory_position,
         total_dec::DOUBLE AS total_system_ideal_requirement, avg_daily_sales, reorder_point,
         CASE WHEN category = 'Non-Moving' OR total_dec <= 0 OR gap <= 0 THEN 0
              ELSE CAST(ceil(greatest(gap, {P.moq}::DECIMAL(18,2))) AS BIGINT) END AS reorder_qty,
         lead_time_demand, safety_stock, multiplier, annual_sales
  FROM hub_calc
)"""


HUB_COLUMNS = (
    "product, location, category, current_stock, inventory_position, total_system_ideal_requirement, "
    "avg_daily_sales, reorder_point, reorder_qty, lead_time_demand, safety_stock, multiplier, annual_sales"
)

LINES = _with(ENTRIES, _lines_cte())

# Size and date range of the clean sales lines.
SALES_DATE_BOUNDS_SQL = LINES + "SELECT count(*)::BIGINT AS lines, min(sale_date) AS first_date, max(sale_date) AS anchor FROM lines"

# Ledger rows of 2024, the four analysis columns.
LEDGER_SCAN_SQL = LINES + (
    "SELECT sale_date, product, location, quantity FROM lines "
    "WHERE sale_date >= DATE '2024-01-01' AND sale_date <= DATE '2024-12-31'"
)

# Latest sale date per export file, and overall under a null file.
LEDGER_HIGH_WATER_MARK_SQL = LINES + (
    "SELECT source_file, max(sale_date) AS latest_sale_date FROM lines GROUP BY source_file "
    "UNION ALL SELECT NULL, max(sale_date) FROM lines"
)

# Rejected vouchers and lines with their reason.
INGEST_REJECTS_SQL = _with(ENTRIES) + f"""
SELECT voucher_id, NULL::INTEGER AS entry, source_file, 'bad_date' AS reason, voucher_date AS raw_value
FROM vouchers WHERE {_date("voucher_date")} IS NULL
UNION ALL
SELECT voucher_id, entry::INTEGER, source_file, reason, actual_qty FROM (
  SELECT voucher_id, entry, source_file, actual_qty,
         CASE WHEN actual_qty IS NULL OR {_strip("actual_qty")} = '' THEN 'blank_quantity'
              WHEN {_qty("actual_qty")} IS NULL THEN 'no_number'
              WHEN {_qty("actual_qty")} = 0 THEN 'zero_quantity'
              WHEN regexp_matches(actual_qty, '[0-9],[0-9]')
                   OR position('-' IN regexp_extract(actual_qty, '^(.*?){_NUM}', 1)) > 0 THEN 'ambiguous_quantity'
         END AS reason
  FROM entries WHERE sale_date IS NOT NULL
) WHERE reason IS NOT NULL"""

# One-row audit of loading all vouchers into an empty ledger.
LOAD_AUDIT_SQL = _with(ENTRIES, _lines_cte()) + """
SELECT (SELECT count(DISTINCT source_file) FROM vouchers)::BIGINT AS files,
       (SELECT count(*) FROM vouchers)::BIGINT AS vouchers,
       (SELECT count(*) FROM lines_raw WHERE q > 0)::BIGINT AS lines_parsed,
       ((SELECT count(*) FROM lines_raw WHERE q > 0) - (SELECT count(*) FROM lines))::BIGINT AS duplicates_dropped,
       0::BIGINT AS ledger_before,
       (SELECT count(*) FROM lines)::BIGINT AS ledger_after"""

# Current stock per product and location.
LOAD_STOCK_SQL = _with(STOCK) + "SELECT product, location, current_stock FROM stock"

# Problems in stock exports.
STOCK_REJECTS_SQL = _with(STOCK) + f"""
SELECT export_id, file_name, NULL::INTEGER AS position, 'count_mismatch' AS reason,
       len(item_names)::VARCHAR || '/' || len(closing_qtys)::VARCHAR AS raw_value
FROM stock_exports WHERE len(item_names) <> len(closing_qtys)
UNION ALL SELECT export_id, file_name, position::INTEGER, 'empty_quantity', raw_qty FROM stock_pairs
  WHERE raw_qty IS NULL OR {_strip("raw_qty")} = ''
UNION ALL SELECT export_id, file_name, position::INTEGER, 'no_number', raw_qty FROM stock_pairs
  WHERE NOT (raw_qty IS NULL OR {_strip("raw_qty")} = '') AND NOT regexp_matches(raw_qty, '[0-9]')
UNION ALL SELECT export_id, file_name, position::INTEGER, 'negative_clamped', raw_qty FROM stock_pairs
  WHERE starts_with(regexp_extract(raw_qty, '{_STOCK_NUM}', 1), '-')
UNION ALL SELECT export_id, file_name, position::INTEGER, 'ambiguous_quantity', raw_qty FROM stock_pairs
  WHERE starts_with({_strip("raw_qty")}, '.') OR regexp_matches(raw_qty, '[0-9],[0-9]')
UNION ALL SELECT export_id, file_name, position::INTEGER, 'blank_name', raw_name FROM stock_pairs
  WHERE coalesce({_product_text("raw_name")}, '') = ''"""

# Row and null counts per voucher column and entry field.
PROFILE_SALES_SQL = "\n UNION ALL ".join(
    [
        f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls FROM vouchers"
        for c in (
            "voucher_id",
            "source_file",
            "voucher_type",
            "voucher_number",
            "voucher_date",
            "party_name",
            "cost_centre",
            "exported_at",
        )
    ]
    + [
        f"SELECT 'entries.{f}', count(*)::BIGINT, count(*) FILTER (WHERE e.{f} IS NULL)::BIGINT "
        "FROM (SELECT unnest(entries) AS e FROM vouchers)"
        for f in ("stock_item_name", "actual_qty", "billed_qty", "rate", "amount", "godowns")
    ]
)

# Entries, distinct products and locations, units and zero-stock rows of current stock.
PROFILE_STOCK_SQL = _with(STOCK) + f"""
SELECT count(*)::BIGINT AS entries, count(DISTINCT product)::BIGINT AS products,
       count(DISTINCT location)::BIGINT AS locations,
       {_fixed_sum('current_stock')} AS units,
       count(*) FILTER (WHERE current_stock = 0)::BIGINT AS zero_stock
FROM stock"""

_FEATURES = _with(ENTRIES, _lines_cte(), STOCK, _trailing("lines", "feat", P.recent_window_days))

# Features, class and multiplier for every sales or stock key.
CLASSIFY_DEMAND_SQL = _FEATURES + f""",
universe AS (SELECT product, location FROM feat UNION SELECT product, location FROM stock),
cls_in AS (
  SELECT u.product, u.location, coalesce(f.annual_sales, 0.0) AS annual_sales,
         coalesce(f.recent_sales, 0.0) AS recent_sales,
         coalesce(f.recent_sales, 0.0) * 1.0::DOUBLE AS annualized_recent,
         coalesce(f.seasonal_avg_monthly, 0.0) AS seasonal_avg_monthly
  FROM universe u LEFT JOIN feat f USING (product, location)
),
cls AS (
  SELECT *, {_velocity_case('annual_sales', 'recent_sales', 'annualized_recent', 'seasonal_avg_monthly')} AS category
  FROM cls_in
)
SELECT product, location, annual_sales, recent_sales, annualized_recent, seasonal_avg_monthly, category,
       {_multiplier('category')} AS multiplier
FROM cls"""

# Number of keys per demand class.
CATEGORY_COUNTS_SQL = f"SELECT category, count(*)::BIGINT AS n FROM ({CLASSIFY_DEMAND_SQL}) GROUP BY category"

# Trailing seasonal monthly rate per key that sold in a period.
SEASONAL_AVG_MONTHLY_SQL = _FEATURES + """
SELECT product, location, seasonal_avg_monthly, years_used::INTEGER AS years_used FROM feat WHERE years_used > 0"""


def _forward(grain: str, src: str = "lines", name: str = "fwd") -> str:
    per, pres, tot = [], [], []
    for k in P.seasonal_years_back:
        start = f"(date_trunc('month', anchor)::DATE - INTERVAL {k} YEAR)::DATE"
        end = f"({start} + INTERVAL {P.seasonal_period_months} MONTH)::DATE"
        inside = f"(sale_date >= least({start}, anchor) AND sale_date <= least({end}, anchor))"
        per.append(f"{_fixed_sum('quantity', inside)} AS units_{k}, count(*) FILTER (WHERE {inside}) AS lines_{k}")
        pres.append(f"(lines_{k} > 0)")
        tot.append(f"CASE WHEN lines_{k} > 0 THEN units_{k} ELSE 0.0 END")
    n = " + ".join(f"CAST({p} AS INTEGER)" for p in pres)
    per_sql = ",\n         ".join(per)
    return f"""
{name}_tagged AS (SELECT s.*, b.anchor FROM {src} s, (SELECT max(sale_date) AS anchor FROM {src}) b),
{name}_per AS (
  SELECT {grain},
         {_fixed_sum('quantity', f'sale_date >= (anchor - INTERVAL {P.recent_window_days} DAY)::DATE')} AS recent_sales,
         count(*) FILTER (WHERE sale_date >= (anchor - INTERVAL {P.recent_window_days} DAY)::DATE) AS recent_lines,
         {per_sql}
  FROM {name}_tagged GROUP BY {grain}
),
{name} AS (
  SELECT {grain}, coalesce(CASE WHEN ({n}) > 0 THEN ({' + '.join(tot)}) / ({n}) END, 0.0) AS seasonal_avg,
         recent_sales, ({n}) > 0 AS has_seasonal, recent_lines > 0 AS has_recent
  FROM {name}_per
)"""


# Mean forward seasonal period total per key.
SEASONAL_FORWARD_AVG_SQL = _with(ENTRIES, _lines_cte(), _forward("product, location")) + """
SELECT product, location, seasonal_avg FROM fwd WHERE has_seasonal"""

_STOCK_AND_LINES = _with(ENTRIES, _lines_cte(), STOCK)
_KEYWORDS = " OR ".join(f"contains(product, '{k}')" for k in P.exclusion_keywords)

# Stocked keys flagged for exclusion from forecasting.
EXCLUDE_KEYWORDS_SQL = _with(STOCK) + f"SELECT product, location, ({_KEYWORDS}) AS excluded FROM stock"

# Stocked keys with their number of sales lines.
MATCH_STOCK_HISTORY_SQL = _STOCK_AND_LINES + """,
counts AS (SELECT product, location, count(*) AS n FROM lines GROUP BY 1, 2)
SELECT product, location, coalesce(n, 0)::BIGINT AS lines, coalesce(n, 0) > 0 AS has_history
FROM stock LEFT JOIN counts USING (product, location)"""

_ROUTING = f"""
counts AS (SELECT product, location, count(*) AS n FROM lines GROUP BY 1, 2),
routing AS (
  SELECT product, location,
         CASE WHEN {_KEYWORDS} THEN 'excluded' WHEN coalesce(n, 0) = 0 THEN 'no_sales'
              WHEN n = 1 THEN 'short_history' ELSE 'fit' END AS reason
  FROM stock LEFT JOIN counts USING (product, location)
)"""

# Per stocked key: fit a model, or fall back to the MOQ, and why.
FORECAST_ROUTING_SQL = _with(ENTRIES, _lines_cte(), STOCK, _ROUTING) + f"""
SELECT product, location, reason, CASE WHEN reason <> 'fit' THEN {P.moq}e0 END AS fallback_qty FROM routing"""

# Holiday windows, one row per day.
HOLIDAY_CALENDAR_SQL = """
SELECT holiday, day_offset::INTEGER AS day_offset, (ds + day_offset::INTEGER) AS ds
FROM (SELECT holiday, ds, unnest(CASE WHEN lower_window <= upper_window
                                      THEN range(lower_window, upper_window + 1) ELSE [] END) AS day_offset
      FROM holidays)"""

# Sales lines beside the stock of their key.
STOCK_THROUGHPUT_SQL = _STOCK_AND_LINES + """
SELECT sale_date, product, location, quantity, source_file, current_stock,
       CASE WHEN current_stock <> 0 THEN quantity / current_stock END AS ratio
FROM lines JOIN stock USING (product, location)"""

# Ten products with the most sales lines.
TOP_PRODUCTS_SQL = LINES + """
SELECT (row_number() OVER (ORDER BY lines DESC, product))::INTEGER AS rank, product, lines
FROM (SELECT product, count(*)::BIGINT AS lines FROM lines GROUP BY product)
ORDER BY lines DESC, product LIMIT 10"""

# Lead-time demand per planner key.
LEAD_TIME_FORECAST_SQL = _with(FORECAST) + "SELECT product, location, forecast_qty FROM lead_time"

# Forecast totals per planner key for the alternative policies.
FORECAST_TOTALS_SQL = _with(FORECAST) + "SELECT product, location, forecast_qty FROM totals"

# One lead-time forecast per stocked key.
COMPLETE_FORECAST_SQL = _with(ENTRIES, _lines_cte(), STOCK, _ROUTING, FORECAST) + f"""
SELECT r.product, r.location,
       CASE WHEN r.reason = 'fit' AND f.forecast_qty IS NOT NULL THEN f.forecast_qty ELSE {P.moq}e0 END AS forecast_qty,
       CASE WHEN r.reason = 'fit' AND f.forecast_qty IS NULL THEN 'no_forecast' ELSE r.reason END AS reason
FROM routing r LEFT JOIN lead_time f USING (product, location)"""

_DAILY = f"""
daily AS (SELECT product, location, sale_date, {_fixed_sum('quantity')} AS demand FROM lines GROUP BY 1, 2, 3),
lb AS (SELECT min(sale_date) AS first_date, max(sale_date) AS anchor FROM lines)"""

# Dense daily demand per stocked key.
ZERO_FILL_DEMAND_SQL = _with(ENTRIES, _lines_cte(), STOCK, _DAILY) + """
SELECT s.product, s.location, g.ds::DATE AS ds, coalesce(d.demand, 0.0) AS demand
FROM stock s, lb, unnest(generate_series(lb.first_date, lb.anchor, INTERVAL 1 DAY)) AS g(ds)
LEFT JOIN daily d ON d.product = s.product AND d.location = s.location AND d.sale_date = g.ds::DATE"""

# Each key's lines in order with a position.
ORDER_SERIES_SQL = LINES + """
SELECT product, location,
       (row_number() OVER (PARTITION BY product, location ORDER BY sale_date, quantity, source_file))::INTEGER AS position,
       sale_date, quantity
FROM lines"""

# Series ids of stocked keys and whether they split back.
SERIES_ID_SQL = _with(STOCK) + """
SELECT product, location, series_id, split_part(series_id, '_', 1) AS id_product,
       substr(series_id, strpos(series_id, '_') + 1) AS id_location,
       split_part(series_id, '_', 1) = product AND substr(series_id, strpos(series_id, '_') + 1) = location AS round_trip
FROM (SELECT product, location, product || '_' || location AS series_id FROM stock)"""


def _level(values: str) -> str:
    lo, hi = P.croston_alphas
    fit = (
        f"list_reduce({values}[2:], lambda acc, x: {{'level': (a::DOUBLE / 100.0::DOUBLE) * x + "
        f"(1.0::DOUBLE - (a::DOUBLE / 100.0::DOUBLE)) * acc.level, 'sse': acc.sse + (x - acc.level) * (x - acc.level)}}, "
        f"{{'level': {values}[1], 'sse': 0.0::DOUBLE}})"
    )
    return (
        f"list_min(list_transform(range({lo}, {hi + 1}), lambda a: "
        f"{{'sse': ({fit}).sse, 'alpha': a, 'level': ({fit}).level}})).level"
    )


CROSTON = f"""
nz AS (SELECT * FROM daily WHERE demand <> 0),
series AS (
  SELECT product, location,
         list(demand ORDER BY sale_date) AS sizes,
         list(gap ORDER BY sale_date) AS gaps
  FROM (SELECT n.*, (coalesce(sale_date - lag(sale_date) OVER (PARTITION BY product, location ORDER BY sale_date),
                             sale_date - lb.first_date + 1))::DOUBLE AS gap
        FROM nz n, lb)
  GROUP BY 1, 2
),
rates AS (
  SELECT s.product, s.location, coalesce({_level('r.sizes')} / {_level('r.gaps')}, 0.0) AS rate
  FROM stock s LEFT JOIN series r USING (product, location)
),
croston AS (
  SELECT product, location, rate,
         list_reduce(list_resize([rate], {P.lead_time_days}, rate), lambda a, x: a + x, 0.0::DOUBLE) AS total,
         list_reduce(list_resize([greatest(rate, 0.0)], {P.lead_time_days}, greatest(rate, 0.0)),
                     lambda a, x: a + x, 0.0::DOUBLE) AS floored
  FROM rates
)"""

# Flat Croston daily forecast per stocked key over the lead time.
FORECAST_CROSTON_SQL = _with(ENTRIES, _lines_cte(), STOCK, _DAILY, CROSTON) + f"""
SELECT product, location, (lb.anchor + h::INTEGER) AS ds, rate AS yhat
FROM croston, lb, range(1, {P.lead_time_days + 1}) AS t(h)"""

_PLAN = _with(ENTRIES, _lines_cte(), STOCK, _trailing("lines", "feat", P.recent_window_days), FORECAST, _plan_cte("feat", "lead_time"))

PLAN_COLUMNS = (
    "product, location, category, current_stock, inventory_position, avg_daily_sales, lead_time_demand, "
    "safety_stock, reorder_point, ideal_order_qty, multiplier, annual_sales, recent_sales, annualized_recent, "
    "seasonal_avg_monthly"
)

# Reorder-point plan for every stocked key.
LOCATION_PLAN_SQL = _PLAN + f"SELECT {PLAN_COLUMNS} FROM plan"

# Location plan with a 90-day recent window.
LOCATION_PLAN_RECENT90_SQL = _with(
    ENTRIES, _lines_cte(), STOCK, _trailing("lines", "feat", 90), FORECAST, _plan_cte("feat", "lead_time", 90)
) + (
    "SELECT product, location, category, annual_sales, recent_sales, annualized_recent, safety_stock, "
    "ideal_order_qty FROM plan"
)

# The hub's purchase order.
HUB_ORDER_SQL = _PLAN.rstrip("\n") + "," + _hub_cte().strip("\n") + f"\nSELECT {HUB_COLUMNS} FROM hub WHERE reorder_qty > 0"

# Hub order netting hub stock once.
HUB_ORDER_NET_ONCE_SQL = _PLAN.rstrip("\n") + "," + _hub_cte(net_once=True).strip("\n") + """
SELECT product, category, inventory_position, total_system_ideal_requirement, reorder_point, reorder_qty
FROM hub WHERE reorder_qty > 0"""

# Hub order from the signed ledger.
HUB_ORDER_SIGNED_SQL = (
    _with(
        ENTRIES,
        _lines_cte("lines", signed=True),
        STOCK,
        _trailing("lines", "feat", P.recent_window_days),
        FORECAST,
        _plan_cte("feat", "lead_time"),
    ).rstrip("\n")
    + ","
    + _hub_cte().strip("\n")
    + """
SELECT product, category, inventory_position, total_system_ideal_requirement, annual_sales, reorder_qty
FROM hub WHERE reorder_qty > 0"""
)

_CROSTON_LT = f"""
croston_lt AS (
  SELECT product, location,
         CASE WHEN round_even(floored, 0) = 0 THEN 0.0 ELSE greatest(round_even(floored, 0), {P.moq}e0) END AS forecast_qty
  FROM croston
)"""

# Hub order driven by Croston forecasts.
HUB_ORDER_CROSTON_SQL = (
    _with(
        ENTRIES,
        _lines_cte(),
        STOCK,
        _DAILY,
        CROSTON,
        _CROSTON_LT,
        _trailing("lines", "feat", P.recent_window_days),
        _plan_cte("feat", "croston_lt"),
    ).rstrip("\n")
    + ","
    + _hub_cte().strip("\n")
    + """
SELECT product, category, inventory_position, total_system_ideal_requirement, lead_time_demand, reorder_qty
FROM hub WHERE reorder_qty > 0"""
)

# Network need per product.
SYSTEM_REQUIREMENT_SQL = _PLAN + """
SELECT product, SUM(ideal_order_qty::DECIMAL(18,2))::DECIMAL(18,2) AS total, count(*)::BIGINT AS locations
FROM plan GROUP BY product"""

# Products and units to order.
ORDER_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS products, coalesce(sum(reorder_qty), 0)::BIGINT AS units FROM ({HUB_ORDER_SQL})"""

# The hub order file read back: sorted by category and product, two-decimal text.
ORDERS_CSV_SQL = f"""
SELECT (row_number() OVER (ORDER BY category, product))::INTEGER AS position, product, category,
       reorder_qty::VARCHAR AS reorder_qty, printf('%.2f', total_system_ideal_requirement) AS total_system_ideal_requirement
FROM ({HUB_ORDER_SQL})"""

# The location plan in report order.
SORT_PLAN_SQL = _PLAN + """
SELECT (row_number() OVER (ORDER BY location, category, product))::INTEGER AS position, product, location, category,
       ideal_order_qty
FROM plan"""


def _buffer_case() -> str:
    return f"""CASE
    WHEN seasonal_avg = 0 AND recent_sales = 0 THEN 'Non-Moving'
    WHEN recent_sales >= {P.trending_threshold}e0 THEN 'Ultra-Fast-Moving'
    WHEN annualized_recent > {P.ultra_fast_from}e0 THEN 'Fast-Moving'
    WHEN annualized_recent > {P.fast_from}e0 THEN 'Trending'
    WHEN seasonal_avg >= {P.seasonal_threshold}e0 THEN 'Seasonal'
    WHEN annualized_recent > {P.medium_from}e0 AND annualized_recent <= {P.medium_to}e0 THEN 'Medium-Demand'
    WHEN annualized_recent <= {P.slow_to}e0 THEN 'Slow-Moving'
    ELSE 'Default' END"""


def _intermittent_case() -> str:
    return f"""CASE
    WHEN seasonal_avg = 0 AND recent_sales = 0 THEN 'Non-Moving'
    WHEN seasonal_avg >= {P.seasonal_threshold}e0 THEN 'Seasonal'
    WHEN annualized_recent > {P.fast_from}e0 THEN 'Fast-Moving'
    WHEN annualized_recent > {P.medium_from}e0 AND annualized_recent <= {P.medium_to}e0 THEN 'Medium-Demand'
    WHEN annualized_recent <= {P.slow_to}e0 THEN 'Slow-Moving'
    WHEN recent_sales >= {P.trending_threshold}e0 THEN 'Trending'
    ELSE 'Default' END"""


# Buffer policy plan.
BUFFER_PLAN_SQL = _with(ENTRIES, _lines_cte(), STOCK, FORECAST, _forward("product, location")) + f""",
b_cls AS (
  SELECT product, location, seasonal_avg, recent_sales, recent_sales * 1.0::DOUBLE AS annualized_recent
  FROM fwd WHERE has_seasonal OR has_recent
),
b_cat AS (SELECT *, {_buffer_case()} AS category FROM b_cls),
b_j AS (
  SELECT c.*, {_multiplier('c.category')} AS multiplier, coalesce(s.current_stock, 0.0) AS current_stock,
         {_r('t.forecast_qty * ' + _multiplier('c.category'), 2)} AS lead_time_demand
  FROM b_cat c LEFT JOIN totals t USING (product, location) LEFT JOIN stock s USING (product, location)
)
SELECT product, location, current_stock, category, seasonal_avg, recent_sales, annualized_recent,
       lead_time_demand, 0.1::DOUBLE * lead_time_demand AS safety_stock,
       CASE WHEN category = 'Non-Moving' THEN 0::BIGINT
            WHEN lead_time_demand IS NULL THEN NULL
            WHEN current_stock <= lead_time_demand / 2 THEN {int(P.moq)}::BIGINT
            ELSE greatest({int(P.moq)}::BIGINT,
                          CAST(ceil(lead_time_demand + 0.1::DOUBLE * lead_time_demand - current_stock) AS BIGINT)) END
         AS reorder_qty,
       multiplier
FROM b_j"""

# Intermittent policy plan on Croston forecasts.
INTERMITTENT_PLAN_SQL = _with(ENTRIES, _lines_cte(), STOCK, _DAILY, CROSTON, _forward("product", name="pfwd")) + f""",
p_cls AS (
  SELECT product, {_intermittent_case()} AS pcat
  FROM (SELECT product, seasonal_avg, recent_sales, recent_sales * 1.0::DOUBLE AS annualized_recent
        FROM pfwd WHERE has_seasonal OR has_recent)
),
i_j AS (
  SELECT c.product, c.location, coalesce(s.current_stock, 0.0) AS current_stock,
         coalesce(p.pcat, 'Non-Moving') AS category,
         {_r(f"CASE WHEN c.total <= 0 THEN {P.moq}e0 ELSE c.total END * CASE WHEN p.pcat IS NULL THEN 1.0::DOUBLE ELSE {_multiplier('p.pcat')} END", 2)} AS lead_time_demand
  FROM croston c LEFT JOIN p_cls p USING (product) LEFT JOIN stock s USING (product, location)
)
SELECT product, location, current_stock, category, lead_time_demand,
       CASE WHEN category = 'Non-Moving' THEN 0::BIGINT
            ELSE greatest({int(P.moq)}::BIGINT, CAST(ceil(lead_time_demand
                 + {_r("lead_time_demand * CASE WHEN category = 'Fast-Moving' THEN 0.5::DOUBLE ELSE 0.2::DOUBLE END", 2)}
                 - current_stock) AS BIGINT)) END AS reorder_qty
FROM i_j"""

# Every statement by job name.
ALL_SQL = {
    "sales_date_bounds": SALES_DATE_BOUNDS_SQL,
    "ledger_scan": LEDGER_SCAN_SQL,
    "ledger_high_water_mark": LEDGER_HIGH_WATER_MARK_SQL,
    "ingest_rejects": INGEST_REJECTS_SQL,
    "load_audit": LOAD_AUDIT_SQL,
    "load_stock": LOAD_STOCK_SQL,
    "stock_rejects": STOCK_REJECTS_SQL,
    "profile_sales": PROFILE_SALES_SQL,
    "profile_stock": PROFILE_STOCK_SQL,
    "classify_demand": CLASSIFY_DEMAND_SQL,
    "category_counts": CATEGORY_COUNTS_SQL,
    "seasonal_avg_monthly": SEASONAL_AVG_MONTHLY_SQL,
    "seasonal_forward_avg": SEASONAL_FORWARD_AVG_SQL,
    "exclude_keywords": EXCLUDE_KEYWORDS_SQL,
    "match_stock_history": MATCH_STOCK_HISTORY_SQL,
    "forecast_routing": FORECAST_ROUTING_SQL,
    "holiday_calendar": HOLIDAY_CALENDAR_SQL,
    "stock_throughput": STOCK_THROUGHPUT_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "lead_time_forecast": LEAD_TIME_FORECAST_SQL,
    "forecast_totals": FORECAST_TOTALS_SQL,
    "complete_forecast": COMPLETE_FORECAST_SQL,
    "zero_fill_demand": ZERO_FILL_DEMAND_SQL,
    "order_series": ORDER_SERIES_SQL,
    "series_id": SERIES_ID_SQL,
    "forecast_croston": FORECAST_CROSTON_SQL,
    "location_plan": LOCATION_PLAN_SQL,
    "location_plan_recent90": LOCATION_PLAN_RECENT90_SQL,
    "hub_order": HUB_ORDER_SQL,
    "hub_order_net_once": HUB_ORDER_NET_ONCE_SQL,
    "hub_order_signed": HUB_ORDER_SIGNED_SQL,
    "hub_order_croston": HUB_ORDER_CROSTON_SQL,
    "system_requirement": SYSTEM_REQUIREMENT_SQL,
    "order_summary": ORDER_SUMMARY_SQL,
    "sort_plan": SORT_PLAN_SQL,
    "orders_csv": ORDERS_CSV_SQL,
    "buffer_plan": BUFFER_PLAN_SQL,
    "intermittent_plan": INTERMITTENT_PLAN_SQL,
}
