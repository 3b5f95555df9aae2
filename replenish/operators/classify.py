"""Demand classes as ordered rule lists; the first rule that holds wins.

Each policy has its own list. One builder turns a list into a single ``when``
chain, which stays inside generated code.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish import config as C
from replenish.config import DEFAULT_POLICY, Policy
from replenish.functions.numeric import category_multiplier

Rule = tuple[Callable[[], Column], str]


def first_match(rules: Sequence[Rule], default: str) -> Column:
    """One ``CASE WHEN`` over the rules, in order, with a default label."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond(), F.lit(label)) if expr is None else expr.when(cond(), F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def _c(name: str) -> Column:
    return F.col(name)


def velocity_rules(p: Policy) -> list[Rule]:
    """Classes of the reorder-point policy, from annual and annualized recent sales
    and the trailing seasonal rate."""
    annual, recent = _c("annual_sales"), _c("recent_sales")
    annualized, seasonal = _c("annualized_recent"), _c("seasonal_avg_monthly")
    return [
        (lambda: annual + recent <= 0, C.NEW_PRODUCT),
        (lambda: (annual <= p.non_moving_threshold) & (annualized <= p.non_moving_threshold), C.NON_MOVING),
        (lambda: (annual > 0) & (F.try_divide(annualized, annual) > p.trending_threshold), C.TRENDING),
        (
            lambda: (annual > 0) & (F.try_divide(seasonal, annual / 12.0) > p.seasonal_threshold),
            C.SEASONAL,
        ),
        (lambda: annualized >= p.ultra_fast_from, C.ULTRA_FAST_MOVING),
        (lambda: annualized >= p.fast_from, C.FAST_MOVING),
        (lambda: annualized >= p.medium_from, C.MEDIUM_DEMAND),
        (lambda: annualized > p.non_moving_threshold, C.SLOW_MOVING),
    ]


def buffer_rules(p: Policy) -> list[Rule]:
    """Classes of the buffer policy, from recent sales and the forward seasonal
    average. The thresholds compare unit counts, and three labels sit on other
    conditions than their names suggest; they are kept as the policy defines them."""
    seasonal, recent, annualized = _c("seasonal_avg"), _c("recent_sales"), _c("annualized_recent")
    return [
        (lambda: (seasonal == 0) & (recent == 0), C.NON_MOVING),
        (lambda: recent >= p.trending_threshold, C.ULTRA_FAST_MOVING),
        (lambda: annualized > p.ultra_fast_from, C.FAST_MOVING),
        (lambda: annualized > p.fast_from, C.TRENDING),
        (lambda: seasonal >= p.seasonal_threshold, C.SEASONAL),
        (lambda: (annualized > p.medium_from) & (annualized <= p.medium_to), C.MEDIUM_DEMAND),
        (lambda: annualized <= p.slow_to, C.SLOW_MOVING),
    ]


def intermittent_rules(p: Policy) -> list[Rule]:
    """Classes of the intermittent policy, per product, seasonal first."""
    seasonal, recent, annualized = _c("seasonal_avg"), _c("recent_sales"), _c("annualized_recent")
    return [
        (lambda: (seasonal == 0) & (recent == 0), C.NON_MOVING),
        (lambda: seasonal >= p.seasonal_threshold, C.SEASONAL),
        (lambda: annualized > p.fast_from, C.FAST_MOVING),
        (lambda: (annualized > p.medium_from) & (annualized <= p.medium_to), C.MEDIUM_DEMAND),
        (lambda: annualized <= p.slow_to, C.SLOW_MOVING),
        (lambda: recent >= p.trending_threshold, C.TRENDING),
    ]


def annualize(recent: Column, window_days: int) -> Column:
    """Recent units scaled to a year: ``recent × (365 / window)``."""
    return recent * F.lit(365.0 / max(1, window_days))


def classify(df: DataFrame, rules: Sequence[Rule], default: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Adds ``category`` and its safety ``multiplier``."""
    category = first_match(rules, default)
    return df.withColumn("category", category).withColumn(
        "multiplier", category_multiplier(F.col("category"), policy.multipliers)
    )


def classify_velocity(features: DataFrame, policy: Policy = DEFAULT_POLICY, recent_days: int | None = None) -> DataFrame:
    """Adds ``annualized_recent``, ``category`` and ``multiplier`` to a frame with
    ``annual_sales``, ``recent_sales`` and ``seasonal_avg_monthly``."""
    recent_days = policy.recent_window_days if recent_days is None else recent_days
    f = features.withColumn("annualized_recent", annualize(F.col("recent_sales"), recent_days))
    return classify(f, velocity_rules(policy), C.NEW_PRODUCT, policy)
