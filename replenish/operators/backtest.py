"""Held-out accuracy of the demand models.

The last ``holdout_days`` days before the anchor are held out; each model is
fitted on the sales up to the cut-off and forecasts the days after it, and the
forecast is compared with what was actually sold in the held-out days. This
tells a planner which model to trust for which product and location.

Both models run as the forecasting jobs do (the same routing, the same per-key
Spark jobs); only the sales they see end at the cut-off, and the seasonal model
forecasts from the cut-off for every key.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.config import DEFAULT_POLICY, Policy
from replenish.functions.numeric import exact_double_sum, exact_sum
from replenish.operators.croston import croston_rates, horizon_sum
from replenish.operators.features import KEY, bound_values
from replenish.operators.forecast import FIT, NO_SALES, forecast_routing, lead_time_total
from replenish.operators.seasonal import FIT_FAILED, fitted, forecast_seasonal_daily, lead_time_totals, model_input

SEASONAL = "seasonal"
CROSTON = "croston"

BACKTEST_COLUMNS = ("product", "location", "model", "reason", "actual_units", "forecast_units", "abs_error")


def holdout_split(sales: DataFrame, holdout_days: int) -> tuple[DataFrame, DataFrame, Column]:
    """(training lines, held-out lines, the cut-off date as a scalar column).

    The cut-off is ``holdout_days`` days before the anchor; training lines are
    dated on or before it and held-out lines after it."""
    cutoff = F.date_sub(bound_values(sales)[1], holdout_days)
    train = sales.where(F.col("sale_date") <= cutoff)
    held = sales.where(F.col("sale_date") > cutoff)
    return train, held, cutoff


def forecast_backtest(
    sales: DataFrame,
    stock: DataFrame,
    holidays: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Per stocked key and model: units sold in the held-out lead time, units the
    model forecast for it (days floored at 0 and summed), and the absolute error.

    ``seasonal`` is the seasonal model on daily totals with the cut-off as the
    common origin; keys it does not fit (excluded, no or one sales line, failed
    fit) have no forecast and carry the route as ``reason``. ``croston`` is the
    flat Croston rate over the lead time; a key without training sales has rate
    0 and reason ``no_sales``."""
    days = policy.lead_time_days
    train, held, cutoff = holdout_split(sales, days)
    actual = held.groupBy(*KEY).agg(exact_sum("quantity").alias("actual_units"))

    routing = forecast_routing(stock, train, policy)
    daily = forecast_seasonal_daily(train, stock, holidays, policy, grain="daily", origin=cutoff, routing=routing)
    seasonal_totals = lead_time_totals(daily, *KEY)
    routed = routing.join(seasonal_totals, list(KEY), "left")
    fitted = (F.col("reason") == FIT) & (F.col("failed") == 0)
    seasonal = routed.select(
        *KEY,
        F.lit(SEASONAL).alias("model"),
        F.when((F.col("reason") == FIT) & (F.col("failed") == 1), F.lit(FIT_FAILED)).otherwise(F.col("reason")).alias("reason"),
        F.when(fitted, F.col("total")).alias("forecast_units"),
    )

    trained = train.select(*KEY).distinct()
    rates = croston_rates(stock, train, policy).join(
        trained.withColumn("has_sales", F.lit(True)), list(KEY), "left"
    )
    croston = rates.select(
        *KEY,
        F.lit(CROSTON).alias("model"),
        F.when(F.col("has_sales"), F.lit(FIT)).otherwise(F.lit(NO_SALES)).alias("reason"),
        horizon_sum(F.greatest(F.col("rate"), F.lit(0.0)), policy).alias("forecast_units"),
    )

    out = seasonal.unionByName(croston).join(actual, list(KEY), "left").withColumn(
        "actual_units", F.coalesce(F.col("actual_units"), F.lit(0.0))
    )
    return out.select(
        *KEY,
        "model",
        "reason",
        "actual_units",
        "forecast_units",
        F.abs(F.col("forecast_units") - F.col("actual_units")).alias("abs_error"),
    )


# Settings of the seasonal model among which to choose.
CHANGEPOINT_PRIORS = (0.3, 0.05)
HOLIDAY_PRIORS = (0.8, 10.0)
SEASONALITIES = ("multiplicative", "additive")


def tune_seasonal(sales: DataFrame, stock: DataFrame, holidays: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per combination of settings: the held-out units of all stocked keys that can
    be fitted, what the model forecasts for them as an order would use it (a failed fit
    counts as the MOQ), and the summed absolute error. ``chosen`` marks the combination of
    least error, of equals the first.

    The model is fitted on sales lines up to the cut-off, and each series is prepared once
    for all combinations."""
    combinations = list(product(CHANGEPOINT_PRIORS, HOLIDAY_PRIORS, SEASONALITIES))
    settings = [policy.with_(changepoint_prior=c, holiday_prior=h, seasonality=s) for c, h, s in combinations]
    train, held, cutoff = holdout_split(sales, policy.lead_time_days)
    routing = forecast_routing(stock, train, policy)
    rows = model_input(train, stock, holidays, policy, "line", cutoff, routing)
    totals = lead_time_totals(fitted(rows, settings), *KEY, "setting")
    actual = held.groupBy(*KEY).agg(exact_sum("quantity").alias("units"))
    moq = F.lit(float(policy.moq))
    keyed = totals.join(actual, list(KEY), "left").select(
        "setting",
        F.coalesce("units", F.lit(0.0)).alias("actual"),
        F.when(F.col("failed") == 1, moq).otherwise(lead_time_total(F.col("total"), policy)).alias("forecast"),
    )
    sums = keyed.groupBy("setting").agg(
        F.count("*").alias("keys"),
        exact_double_sum("actual").alias("actual_units"),
        exact_double_sum("forecast").alias("forecast_units"),
        exact_double_sum(F.abs(F.col("forecast") - F.col("actual"))).alias("abs_error"),
    )
    names = "setting int, changepoint_prior_scale double, holidays_prior_scale double, seasonality_mode string"
    tried = sales.sparkSession.createDataFrame([(i, *c) for i, c in enumerate(combinations)], names)
    out = tried.join(sums, "setting", "left").fillna(0)
    # One row per combination, so one task ranks them.
    best = F.row_number().over(Window.orderBy("abs_error", "setting")) == 1
    return out.withColumn("chosen", best).drop("setting")
