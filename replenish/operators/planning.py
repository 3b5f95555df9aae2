"""Replenishment policies over stocked keys.

``location_plan`` is the reorder-point policy for every stocked product and
location; ``hub_order`` nets the whole network's need against the hub's stock
into one purchase order. ``buffer_plan`` and ``intermittent_plan`` are the two
alternative policies. Each takes its forecast as a table, so any model (or a
planner's own numbers) can drive it.

Sums that decide an order are taken as ``decimal(18,2)`` over values that were
already rounded to cents, so a ceiling never depends on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish import config as C
from replenish.config import DEFAULT_POLICY, Policy
from replenish.functions.numeric import category_multiplier, ceil_long, round_half_even
from replenish.operators.classify import (
    annualize,
    buffer_rules,
    classify,
    classify_velocity,
    intermittent_rules,
)
from replenish.operators.features import KEY, forward_features, trailing_seasonal
from replenish.schemas import MONEY

PLAN_COLUMNS = (
    "product",
    "location",
    "category",
    "current_stock",
    "inventory_position",
    "avg_daily_sales",
    "lead_time_demand",
    "safety_stock",
    "reorder_point",
    "ideal_order_qty",
    "multiplier",
    "annual_sales",
    "recent_sales",
    "annualized_recent",
    "seasonal_avg_monthly",
)

HUB_ORDER_COLUMNS = (
    "product",
    "location",
    "category",
    "current_stock",
    "inventory_position",
    "total_system_ideal_requirement",
    "avg_daily_sales",
    "reorder_point",
    "reorder_qty",
    "lead_time_demand",
    "safety_stock",
    "multiplier",
    "annual_sales",
)

# Decimal places of each location-plan column in the published plan.
PLAN_ROUNDING = {
    "current_stock": 2,
    "inventory_position": 2,
    "avg_daily_sales": 3,
    "lead_time_demand": 2,
    "safety_stock": 2,
    "reorder_point": 2,
    "ideal_order_qty": 2,
    "multiplier": 2,
    "annual_sales": 0,
    "recent_sales": 0,
    "annualized_recent": 0,
    "seasonal_avg_monthly": 2,
}


def demand_classes(
    sales: DataFrame,
    keys: DataFrame | None = None,
    policy: Policy = DEFAULT_POLICY,
    recent_days: int | None = None,
) -> DataFrame:
    """Sales features, class and multiplier for every sales key and every key in
    ``keys`` (typically the stock keys); missing figures are 0."""
    feats = trailing_seasonal(sales, policy, recent_days).drop("years_used")
    if keys is not None:
        feats = feats.join(keys.select(*KEY).distinct(), list(KEY), "full")
    feats = feats.select(
        *KEY,
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("annual_sales", "recent_sales", "seasonal_avg_monthly")],
    )
    return classify_velocity(feats, policy, recent_days)


def location_plan(
    sales: DataFrame,
    stock: DataFrame,
    forecast: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    recent_days: int | None = None,
    rounded: bool = True,
) -> DataFrame:
    """Reorder-point plan, one row per stocked key.

    ``forecast`` has ``product, location, forecast_qty`` (lead-time demand); a
    key without one has lead-time demand 0. Keys with sales but no stock are
    not planned. Values are computed unrounded and rounded once at the end."""
    feats = trailing_seasonal(sales, policy, recent_days).drop("years_used")
    j = stock.select(*KEY, "current_stock").join(feats, list(KEY), "left")
    j = j.join(forecast.select(*KEY, "forecast_qty"), list(KEY), "left")
    j = j.select(
        *KEY,
        "current_stock",
        F.coalesce(F.col("forecast_qty"), F.lit(0.0)).alias("lead_time_demand"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("annual_sales", "recent_sales", "seasonal_avg_monthly")],
    )
    return reorder_points(j, policy, recent_days, rounded).select(*PLAN_COLUMNS)


def reorder_points(keys: DataFrame, policy: Policy = DEFAULT_POLICY, recent_days: int | None = None, rounded: bool = True) -> DataFrame:
    """Adds class, safety stock, reorder point and ideal order to keys with their stock,
    lead-time demand and sales figures."""
    j = classify_velocity(keys, policy, recent_days)
    avg_daily = F.greatest(F.lit(0.0), F.col("annualized_recent") / F.lit(365.0))
    safety = F.when(F.col("category") == C.NON_MOVING, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.col("avg_daily_sales") * F.lit(policy.base_safety_days) * F.col("multiplier"))
    )
    plan = (
        j.withColumn("avg_daily_sales", avg_daily)
        .withColumn("safety_stock", safety)
        .withColumn("reorder_point", F.col("lead_time_demand") + F.col("safety_stock"))
        .withColumn("inventory_position", F.col("current_stock"))
        .withColumn("ideal_order_qty", F.greatest(F.lit(0.0), F.col("reorder_point") - F.col("inventory_position")))
    )
    return plan.withColumns({c: round_half_even(c, d) for c, d in PLAN_ROUNDING.items()}) if rounded else plan


def system_requirement(plan: DataFrame) -> DataFrame:
    """Network-wide need per product: the exact sum of the two-decimal ideal
    orders of all its locations, hub included, and how many locations it has."""
    return plan.groupBy("product").agg(
        F.sum(F.col("ideal_order_qty").cast(MONEY)).cast(MONEY).alias("total"),
        F.count(F.lit(1)).alias("locations"),
    )


def _hub_rows(plan: DataFrame, policy: Policy) -> DataFrame:
    return plan.where(F.col("location") == F.lit(policy.hub))


def _order_qty(category, total, gap, policy: Policy):
    veto = (category == C.NON_MOVING) | (total <= 0) | (gap <= 0)
    return F.when(veto, F.lit(0).cast("bigint")).otherwise(
        ceil_long(F.greatest(gap, F.lit(policy.moq).cast(MONEY)))
    )


def hub_order(plan: DataFrame, policy: Policy = DEFAULT_POLICY, net_once: bool = False) -> DataFrame:
    """The hub's purchase order from a rounded location plan.

    By default the gap is the network total minus the hub's stock. The hub's own
    need already nets its stock, so that stock counts twice; ``net_once=True``
    uses branch needs plus the hub's reorder point minus hub stock instead.
    A product is never ordered when the hub does not stock it, when the hub
    classes it non-moving, or when the total or the gap is not positive.
    Otherwise the order is the gap, at least the MOQ, rounded up."""
    hub_name = F.lit(policy.hub)
    needs = plan.groupBy("product").agg(
        F.sum(F.col("ideal_order_qty").cast(MONEY)).alias("total"),
        F.sum(F.when(F.col("location") != hub_name, F.col("ideal_order_qty").cast(MONEY))).alias("branch_total"),
    )
    j = _hub_rows(plan, policy).join(needs, ["product"], "left")
    total = F.coalesce(F.col("total"), F.lit(0).cast(MONEY))
    if net_once:
        branches = F.coalesce(F.col("branch_total"), F.lit(0).cast(MONEY))
        gap = branches + F.col("reorder_point").cast(MONEY) - F.col("inventory_position").cast(MONEY)
    else:
        gap = total - F.col("inventory_position").cast(MONEY)
    out = j.withColumn("total_system_ideal_requirement", total.cast("double")).withColumn(
        "reorder_qty", _order_qty(F.col("category"), total, gap, policy)
    )
    return out.where(F.col("reorder_qty") > 0).select(*HUB_ORDER_COLUMNS)


def buffer_needs(keys: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Adds class, lead-time demand and safety stock of the buffer policy to keys with
    their forward features and ``forecast_qty``."""
    j = keys.withColumn("annualized_recent", annualize(F.col("recent_sales"), policy.recent_window_days))
    j = classify(j, buffer_rules(policy), C.DEFAULT, policy)
    j = j.withColumn("lead_time_demand", round_half_even(F.col("forecast_qty") * F.col("multiplier"), 2))
    return j.withColumn("safety_stock", F.lit(0.1) * F.col("lead_time_demand"))


def buffer_plan(
    sales: DataFrame,
    stock: DataFrame,
    forecast_totals: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Buffer policy per key that sold recently or in a forward seasonal period.

    Lead-time demand is the forecast total scaled by the class multiplier; the
    safety buffer is a tenth of it. Non-moving keys order nothing; keys whose
    stock is at most half the lead-time demand order exactly the MOQ; others
    order the shortfall rounded up, at least the MOQ. A key without a forecast
    has no lead-time demand and no order."""
    f = forward_features(sales, KEY, policy).where(F.col("has_seasonal") | F.col("has_recent"))
    j = f.join(forecast_totals.select(*KEY, "forecast_qty"), list(KEY), "left").join(
        stock.select(*KEY, "current_stock"), list(KEY), "left"
    )
    j = buffer_needs(j.withColumn("current_stock", F.coalesce(F.col("current_stock"), F.lit(0.0))), policy)
    ltd_c, ss_c, st_c = F.col("lead_time_demand"), F.col("safety_stock"), F.col("current_stock")
    reorder = (
        F.when(F.col("category") == C.NON_MOVING, F.lit(0).cast("bigint"))
        .when(ltd_c.isNull(), F.lit(None).cast("bigint"))
        .when(st_c <= ltd_c / 2, F.lit(int(policy.moq)).cast("bigint"))
        .otherwise(F.greatest(F.lit(int(policy.moq)).cast("bigint"), ceil_long(ltd_c + ss_c - st_c)))
    )
    return j.select(
        *KEY,
        "current_stock",
        "category",
        "seasonal_avg",
        "recent_sales",
        "annualized_recent",
        "lead_time_demand",
        "safety_stock",
        reorder.alias("reorder_qty"),
        "multiplier",
    )


def intermittent_classes(features: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Class and multiplier of each product with forward features, as ``product_category``
    and ``product_multiplier`` beside the columns that tell the rows apart."""
    f = features.where(F.col("has_seasonal") | F.col("has_recent"))
    f = f.withColumn("annualized_recent", annualize(F.col("recent_sales"), policy.recent_window_days))
    f = classify(f, intermittent_rules(policy), C.DEFAULT, policy)
    grain = [c for c in features.columns if c in ("anchor", "product")]
    return f.select(*grain, F.col("category").alias("product_category"), F.col("multiplier").alias("product_multiplier"))


def intermittent_needs(keys: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Adds class, lead-time demand and safety stock of the intermittent policy to keys with
    ``forecast_qty`` and, where it has one, their product's class."""
    qty = F.when(F.col("forecast_qty") <= 0, F.lit(float(policy.moq))).otherwise(F.col("forecast_qty"))
    multiplier = F.when(F.col("product_category").isNull(), F.lit(1.0)).otherwise(F.col("product_multiplier"))
    j = keys.withColumn("category", F.coalesce(F.col("product_category"), F.lit(C.NON_MOVING)))
    j = j.withColumn("lead_time_demand", round_half_even(qty * multiplier, 2))
    buffer = F.when(F.col("category") == C.FAST_MOVING, F.lit(0.5)).otherwise(F.lit(0.2))
    return j.withColumn("safety_stock", round_half_even(F.col("lead_time_demand") * buffer, 2))


def intermittent_plan(
    sales: DataFrame,
    stock: DataFrame,
    croston_totals: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Intermittent policy: classes per product over all locations, lead-time
    demand from Croston totals per stocked key, and a 50% (fast movers) or 20%
    safety buffer. A product with no class is non-moving with multiplier 1.
    Non-moving keys order nothing; others at least the MOQ."""
    f = intermittent_classes(forward_features(sales, ("product",), policy), policy)
    keys = croston_totals.select(*KEY, "forecast_qty").join(f, ["product"], "left").join(stock.select(*KEY, "current_stock"), list(KEY), "left")
    j = intermittent_needs(keys.withColumn("current_stock", F.coalesce(F.col("current_stock"), F.lit(0.0))), policy)
    reorder = F.when(F.col("category") == C.NON_MOVING, F.lit(0).cast("bigint")).otherwise(
        F.greatest(
            F.lit(int(policy.moq)).cast("bigint"),
            ceil_long(F.col("lead_time_demand") + F.col("safety_stock") - F.col("current_stock")),
        )
    )
    return j.select(*KEY, "current_stock", "category", "lead_time_demand", reorder.alias("reorder_qty"))
