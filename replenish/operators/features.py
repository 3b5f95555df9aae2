"""Sales features measured from the anchor, the latest sale date in the ledger.

All per-key figures of one policy come from a single ``groupBy`` with
conditional sums, so the ledger is scanned and shuffled once; map-side partial
aggregation keeps a hot product from landing in one task. Date bounds (first
sale, anchor, period spans) are scalar subqueries: each global aggregate runs
once and its value is inlined into the plan, with no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.config import DEFAULT_POLICY, Policy
from replenish.functions.numeric import exact_sum_if

KEY = ("product", "location")


def sales_bounds(sales: DataFrame) -> DataFrame:
    """One row: number of lines, first sale date and the anchor (latest date).
    With no lines the count is 0 and both dates are null."""
    return sales.agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("anchor"),
    )


def bound_values(sales: DataFrame) -> tuple[Column, Column]:
    """``(first_date, anchor)`` of the lines as scalar values: one global
    aggregate, computed once and inlined wherever the columns are used."""
    b = sales.agg(F.struct(F.min("sale_date").alias("first_date"), F.max("sale_date").alias("anchor"))).scalar()
    return b["first_date"], b["anchor"]


def with_bounds(sales: DataFrame) -> DataFrame:
    """Adds ``first_date`` and ``anchor`` to every line."""
    first_date, anchor = bound_values(sales)
    return sales.withColumns({"first_date": first_date, "anchor": anchor})


def trailing_period(anchor: Column, years_back: int, months: int) -> tuple[Column, Column]:
    """The ``months`` months up to the anchor's date ``years_back`` years ago, cut at
    1 January of that year. 29 February maps to 28 February."""
    end = F.add_months(anchor, -12 * years_back)
    start = F.greatest(F.date_add(F.add_months(end, -months), 1), F.trunc(end, "year"))
    return start, end


def forward_period(as_of: Column, anchor: Column, years_back: int, months: int) -> tuple[Column, Column]:
    """From the first day of the as-of month ``years_back`` years ago to the same day
    ``months`` months later, inclusive; both bounds capped at the anchor."""
    start = F.add_months(F.trunc(as_of, "month"), -12 * years_back)
    end = F.add_months(start, months)
    return F.least(start, anchor), F.least(end, anchor)


def _in(c: Column, bounds: tuple[Column, Column]) -> Column:
    return (c >= bounds[0]) & (c <= bounds[1])


def _mean_in_order(values: Sequence[Column], present: Sequence[Column]) -> tuple[Column, Column]:
    """Mean of the values that are present, added in the given order so the
    result is the same on every run. Returns (mean or null, count)."""
    total = None
    for v, p in zip(values, present):
        term = F.when(p, v).otherwise(F.lit(0.0))
        total = term if total is None else total + term
    n = None
    for p in present:
        term = p.cast("int")
        n = term if n is None else n + term
    return F.when(n > 0, total / n), n


def _window_sums(
    tagged: DataFrame,
    grain: Sequence[str],
    windows: dict[str, Column],
    periods: dict[int, tuple[Column, Column]],
) -> DataFrame:
    """Per grain: units and lines in each window and period."""
    d = F.col("sale_date")
    aggs = [exact_sum_if(cond, F.col("quantity")).alias(name) for name, cond in windows.items()]
    for k, bounds in periods.items():
        inside = _in(d, bounds)
        aggs.append(exact_sum_if(inside, F.col("quantity")).alias(f"units_{k}"))
        aggs.append(F.count_if(inside).alias(f"lines_{k}"))
    for name, cond in windows.items():
        aggs.append(F.count_if(cond).alias(f"{name}_lines"))
    return tagged.groupBy(*grain).agg(*aggs)


def _trailing_windows(policy: Policy, recent_days: int | None) -> tuple[dict[str, Column], dict[int, tuple[Column, Column]], list[Column]]:
    """Windows and seasonal periods up to ``anchor``, and the day span of each period over the rows of a group."""
    recent_days = policy.recent_window_days if recent_days is None else recent_days
    anchor, d = F.col("anchor"), F.col("sale_date")
    windows = {
        "annual_sales": (d > F.date_sub(anchor, 365)) & (d <= anchor),
        "recent_sales": (d > F.date_sub(anchor, recent_days)) & (d <= anchor),
    }
    periods = {k: trailing_period(anchor, k, policy.seasonal_period_months) for k in policy.seasonal_years_back}
    spans = []
    for k, bounds in periods.items():
        inside = _in(d, bounds)
        spans.append((F.datediff(F.max(F.when(inside, d)), F.min(F.when(inside, d))) + 1).alias(f"span_{k}"))
    return windows, periods, spans


def _with_monthly_rate(sums: DataFrame, years: Sequence[int], grain: Sequence[str], policy: Policy) -> DataFrame:
    rates, present = [], []
    for k in years:
        months = F.greatest(F.lit(1.0), F.col(f"span_{k}").cast("double") / F.lit(policy.month_days))
        rates.append(F.col(f"units_{k}") / months)
        present.append(F.col(f"span_{k}").isNotNull() & (F.col(f"lines_{k}") > 0))
    mean, n = _mean_in_order(rates, present)
    return sums.select(*grain, "annual_sales", "recent_sales", mean.alias("seasonal_avg_monthly"), n.alias("years_used"))


def trailing_seasonal(sales: DataFrame, policy: Policy = DEFAULT_POLICY, recent_days: int | None = None) -> DataFrame:
    """Per sales key: ``annual_sales`` (365 days to the anchor), ``recent_sales``
    (``recent_days`` days, by default the policy's window), and the trailing
    seasonal monthly rate with the number of years it averages.

    For each year back, the period's day span is measured over all keys
    together; a year in which no key sold is skipped, and a key's average
    covers only the years in which it sold.
    """
    tagged = with_bounds(sales)
    windows, periods, span_aggs = _trailing_windows(policy, recent_days)
    per_key = _window_sums(tagged, KEY, windows, periods)
    # Day span of each period over all keys: one global aggregate of the sale
    # dates, combined map-side, computed once and inlined. Taking it from the
    # per-key rows instead would shuffle every line by key a second time.
    spans = tagged.agg(F.struct(*span_aggs)).scalar()
    joined = per_key.withColumns({f"span_{k}": spans[f"span_{k}"] for k in periods})
    return _with_monthly_rate(joined, list(periods), KEY, policy)


def as_of_each(days: DataFrame, dates: Column) -> DataFrame:
    """Sales days once for each of the ``dates`` (an array) by which they had happened, as ``anchor``."""
    return days.withColumn("anchor", F.explode(dates)).where(F.col("anchor") >= F.col("sale_date"))


def trailing_seasonal_history(tagged: DataFrame, policy: Policy = DEFAULT_POLICY, open_days: DataFrame | None = None) -> DataFrame:
    """:func:`trailing_seasonal` as of many days at once, with the day as ``anchor``, from
    rows of :func:`as_of_each`. ``open_days`` are such rows for the days on which anything was
    sold; they set how long a period is, if ``tagged`` lacks some keys."""
    open_days = tagged if open_days is None else open_days
    windows, periods, span_aggs = _trailing_windows(policy, None)
    per_key = _window_sums(tagged, ("anchor", *KEY), windows, periods)
    # One row per anchor.
    joined = per_key.join(open_days.groupBy("anchor").agg(*span_aggs), "anchor")
    return _with_monthly_rate(joined, list(periods), ("anchor", *KEY), policy)


def seasonal_avg_monthly(sales: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Keys that sold in at least one trailing seasonal period, with their average
    monthly rate over those periods and how many years it covers."""
    t = trailing_seasonal(sales, policy)
    return t.where(F.col("years_used") > 0).select(*KEY, "seasonal_avg_monthly", F.col("years_used").cast("int"))


def forward_features(
    sales: DataFrame,
    grain: Sequence[str] = KEY,
    policy: Policy = DEFAULT_POLICY,
    as_of: Column | None = None,
    recent_days: int | None = None,
) -> DataFrame:
    """Per ``grain``: ``seasonal_avg`` (mean period total over the forward
    seasonal periods in which it sold, 0 if none), ``recent_sales`` (units dated
    on or after ``as_of − recent_days``, no upper bound) and flags telling
    whether it sold in either. ``as_of`` defaults to the anchor."""
    as_of = F.col("anchor") if as_of is None else as_of
    return _forward_figures(with_bounds(sales), grain, as_of, policy, recent_days)


def forward_features_history(tagged: DataFrame, grain: Sequence[str] = KEY, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """:func:`forward_features` as of many days at once, with the day as ``anchor``, from rows
    of :func:`as_of_each`."""
    return _forward_figures(tagged, ("anchor", *grain), F.col("anchor"), policy, None)


def _forward_figures(tagged: DataFrame, grain: Sequence[str], as_of: Column, policy: Policy, recent_days: int | None) -> DataFrame:
    recent_days = policy.recent_window_days if recent_days is None else recent_days
    windows = {"recent_sales": F.col("sale_date") >= F.date_sub(as_of, recent_days)}
    periods = {k: forward_period(as_of, F.col("anchor"), k, policy.seasonal_period_months) for k in policy.seasonal_years_back}
    per = _window_sums(tagged, grain, windows, periods)
    totals = [F.col(f"units_{k}") for k in periods]
    present = [F.col(f"lines_{k}") > 0 for k in periods]
    mean, n = _mean_in_order(totals, present)
    return per.select(
        *grain,
        F.coalesce(mean, F.lit(0.0)).alias("seasonal_avg"),
        F.col("recent_sales"),
        (n > 0).alias("has_seasonal"),
        (F.col("recent_sales_lines") > 0).alias("has_recent"),
    )


def seasonal_forward_avg(sales: DataFrame, grain: Sequence[str] = KEY, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per ``grain`` that sold in a forward seasonal period: the mean period total."""
    f = forward_features(sales, grain, policy)
    return f.where("has_seasonal").select(*grain, "seasonal_avg")
