"""Forecast preparation: conforming external forecasts, lead-time totals,
routing stocked keys to a model or to the minimum order quantity, and the
inputs per-series models need (holiday windows, dense demand panels, ordered
series, series ids).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.config import DEFAULT_POLICY, Policy
from replenish.functions.numeric import exact_double_sum, exact_sum
from replenish.functions.text import conform_location, conform_product
from replenish.operators.features import KEY, bound_values

EXCLUDED = "excluded"
NO_SALES = "no_sales"
SHORT_HISTORY = "short_history"
FIT = "fit"
NO_FORECAST = "no_forecast"


def conform_forecast(forecasts: DataFrame) -> DataFrame:
    """Daily forecast rows with keys in the stock key form; ``yhat`` as given."""
    return forecasts.select(
        conform_product("product").alias("product"),
        conform_location("location").alias("location"),
        "ds",
        "yhat",
    )


def _usable(yhat: Column) -> Column:
    return F.when(~F.isnan(yhat), yhat)


def lead_time_total(total: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Lead-time demand from a sum of floored daily values: rounded half to even
    to whole units; 0 stays 0 and anything else is at least the MOQ."""
    rounded = F.rint(total)
    return F.when(rounded == 0, F.lit(0.0)).otherwise(F.greatest(rounded, F.lit(float(policy.moq))))


def lead_time_forecast(forecasts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Total lead-time demand per key: each day floored at 0 (null and NaN count
    as 0), summed, rounded, lifted to the MOQ unless 0. Repeated rows count.

    The sum is exact and combined map-side, so a key with any number of rows
    costs no more memory than one with a few."""
    f = conform_forecast(forecasts)
    floored = F.greatest(F.coalesce(_usable(F.col("yhat")), F.lit(0.0)), F.lit(0.0))
    return f.groupBy(*KEY).agg(lead_time_total(exact_double_sum(floored), policy).alias("forecast_qty"))


def forecast_totals(forecasts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Total forecast per key for the alternative policies: null and NaN ignored,
    negatives counted; a total at or below 0, or no usable value, gives the MOQ."""
    f = conform_forecast(forecasts)
    agg = f.groupBy(*KEY).agg(exact_double_sum("yhat").alias("total"))
    qty = F.when(F.col("total").isNull() | (F.col("total") <= 0), F.lit(float(policy.moq))).otherwise(F.col("total"))
    return agg.select(*KEY, qty.alias("forecast_qty"))


def exclusion_flag(product: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """True when the cleaned product name contains an exclusion keyword."""
    flag = F.lit(False)
    for kw in policy.exclusion_keywords:
        flag = flag | product.contains(kw)
    return flag


def exclude_keywords(stock: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return stock.select(*KEY, exclusion_flag(F.col("product"), policy).alias("excluded"))


def line_counts(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*KEY).agg(F.count(F.lit(1)).alias("lines"))


def match_stock_history(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Each stocked key with its number of sales lines and whether it has any."""
    counts = line_counts(sales)
    j = stock.select(*KEY).join(counts, list(KEY), "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    return j.select(*KEY, lines.alias("lines"), (lines > 0).alias("has_history"))


def forecast_routing(stock: DataFrame, sales: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per stocked key: ``excluded``, ``no_sales``, ``short_history`` (one line)
    or ``fit``; every route but ``fit`` falls back to the MOQ."""
    h = match_stock_history(stock, sales)
    reason = (
        F.when(exclusion_flag(F.col("product"), policy), F.lit(EXCLUDED))
        .when(F.col("lines") == 0, F.lit(NO_SALES))
        .when(F.col("lines") == 1, F.lit(SHORT_HISTORY))
        .otherwise(F.lit(FIT))
    )
    fallback = F.when(reason != FIT, F.lit(float(policy.moq))).cast("double")
    return h.select(*KEY, reason.alias("reason"), fallback.alias("fallback_qty"))


def complete_forecast(routing: DataFrame, model_totals: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Exactly one lead-time forecast per routed key. Keys routed to ``fit`` take
    the model's total, or the MOQ with reason ``no_forecast`` when the model
    has none; every other route takes the MOQ."""
    j = routing.join(model_totals.select(*KEY, F.col("forecast_qty").alias("model_qty")), list(KEY), "left")
    fit = F.col("reason") == FIT
    missing = fit & F.col("model_qty").isNull()
    reason = F.when(missing, F.lit(NO_FORECAST)).otherwise(F.col("reason"))
    qty = F.when(fit & ~missing, F.col("model_qty")).otherwise(F.lit(float(policy.moq)))
    return j.select(*KEY, qty.alias("forecast_qty"), reason.alias("reason"))


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    """One row per holiday and day of its effect window, with the offset."""
    offsets = F.when(
        F.col("lower_window") <= F.col("upper_window"),
        F.sequence(F.col("lower_window"), F.col("upper_window")),
    ).otherwise(F.array().cast("array<int>"))
    return holidays.select("holiday", "ds", F.explode(offsets).alias("day_offset")).select(
        "holiday",
        F.col("day_offset").cast("int").alias("day_offset"),
        F.date_add("ds", F.col("day_offset")).alias("ds"),
    )


def daily_demand(sales: DataFrame) -> DataFrame:
    """Units per key and sale day; same-day lines add up."""
    return sales.groupBy(*KEY, "sale_date").agg(exact_sum("quantity").alias("demand"))


def zero_fill_demand(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Dense daily panel per stocked key from the first sale date of all lines to
    the anchor, 0 on days without sales."""
    first_date, anchor = bound_values(sales)
    day = F.struct(F.col("sale_date").alias("ds"), "demand")
    # At most one entry per calendar day, so only sale days are shuffled, and each key's
    # zero days are filled in from one sale day to the next.
    sold = daily_demand(sales).groupBy(*KEY).agg(F.array_sort(F.collect_list(day)).alias("sold"))
    start = F.array(F.struct(first_date.alias("ds"), F.lit(0.0).alias("demand")))
    keys = stock.select(*KEY).join(sold, list(KEY), "left").select(*KEY, F.coalesce("sold", F.slice(start, 1, 0)).alias("sold"))
    runs = keys.select(*KEY, F.explode(F.arrays_zip(F.concat(start, "sold").alias("at"), F.col("sold.ds").alias("next"))).alias("run"))
    runs = runs.select(*KEY, F.col("run.at.ds").alias("from"), "run.at.demand", F.coalesce(F.date_sub("run.next", 1), anchor).alias("until"))
    # A sale on the first day of all leaves no zero days before it.
    days = runs.where("until >= from").select(*KEY, "from", "demand", F.explode(F.sequence("from", "until")).alias("ds"))
    return days.select(*KEY, "ds", F.coalesce(F.when(F.col("ds") == F.col("from"), F.col("demand")), F.lit(0.0)).alias("demand"))


def order_series(sales: DataFrame) -> DataFrame:
    """Each key's lines in (date, quantity, file) order with a 1-based position.

    Positions are built from running counts so that no task holds a whole key:
    the offset of each day within its key (a key has at most one row per
    calendar day), the offset of each quantity within its day, and a row number
    among lines of the same key, day and quantity, which differ only by file.
    """
    k = list(KEY)
    qtys = sales.groupBy(*k, "sale_date", "quantity").agg(F.count(F.lit(1)).alias("n_qty"))
    # Lines per day are summed from the (day, quantity) counts, not the lines.
    days = qtys.groupBy(*k, "sale_date").agg(F.sum("n_qty").alias("n_day"))
    days = days.withColumn(
        "day_offset",
        F.coalesce(
            F.sum("n_day").over(Window.partitionBy(*k).orderBy("sale_date").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    qtys = qtys.withColumn(
        "qty_offset",
        F.coalesce(
            F.sum("n_qty").over(Window.partitionBy(*k, "sale_date").orderBy("quantity").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    offsets = qtys.join(days, [*k, "sale_date"]).select(
        *k, "sale_date", "quantity", (F.col("day_offset") + F.col("qty_offset")).alias("base")
    )
    ranked = sales.select(*k, "sale_date", "quantity", "source_file").join(offsets, [*k, "sale_date", "quantity"])
    rn = F.row_number().over(Window.partitionBy(*k, "sale_date", "quantity").orderBy("source_file"))
    return ranked.select(*k, (F.col("base") + rn).cast("int").alias("position"), "sale_date", "quantity")


def series_id(stock: DataFrame) -> DataFrame:
    """Joins each key into ``product_location`` and splits it at the first ``_``;
    a key with ``_`` in its product does not survive the round trip."""
    sid = F.concat_ws("_", "product", "location")
    return (
        stock.select(*KEY, sid.alias("series_id"))
        .withColumn("id_product", F.substring_index("series_id", "_", 1))
        .withColumn("id_location", F.expr("substring(series_id, instr(series_id, '_') + 1)"))
        .withColumn(
            "round_trip",
            (F.col("id_product") == F.col("product")) & (F.col("id_location") == F.col("location")),
        )
    )
