"""Replays past months under each replenishment policy.

Everything that a policy's order depends on but the stock on hand (classes, forecasts,
safety stock as of each month end) comes from Spark jobs over all keys at once. The stock
depends on earlier orders, so keys are then replayed day by day, many at a time, in tasks
that hold one row per sale day and month end of each key."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish import config as C
from replenish.config import DEFAULT_POLICY, Policy
from replenish.functions.numeric import exact_sum
from replenish.operators.features import KEY, as_of_each, bound_values, forward_features_history, trailing_seasonal_history
from replenish.operators.forecast import daily_demand, lead_time_total
from replenish.operators.history import demand_as_of
from replenish.operators.partitioning import by_series, whole_series
from replenish.operators.planning import buffer_needs, intermittent_classes, intermittent_needs, reorder_points

REORDER_POINT, BUFFER, INTERMITTENT = "reorder_point", "buffer", "intermittent"

# Stock is counted in millionths of a unit, so that nothing is lost by rounding.
UNIT = 1_000_000

# Rows whose keys are replayed together.
ROWS_AT_ONCE = 100_000

NEEDS = ("reorder_point_need", "buffer_need", "buffer_low", "intermittent_need")

RESULT = (
    "policy string, product string, location string, start_date date, start_stock double, ordered double, "
    "served double, lost double, average_stock double, on_order double, final_stock double"
)


def first_stock(reports: DataFrame, sales: DataFrame) -> DataFrame:
    """Each key's first reported stock, ``start_stock`` on ``start_date``, if before the latest sale."""
    first = reports.groupBy(*KEY).agg(F.min(F.struct("report_date", "current_stock")).alias("first"))
    keys = first.select(*KEY, F.col("first.report_date").alias("start_date"), F.col("first.current_stock").alias("start_stock"))
    return keys.where(F.col("start_date") < bound_values(sales)[1])


def order_needs(keys: DataFrame, sales: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """For each key and month end from its start to the latest sale, what each policy aims at as
    of that day: ``<policy>_need`` is the stock to fill up to, null where it orders nothing;
    the buffer policy orders its minimum at ``buffer_low`` or less."""
    anchor = bound_values(sales)[1]
    months = F.sequence(F.trunc("start_date", "month"), anchor, F.expr("interval 1 month"))
    due = keys.select(*KEY, "start_date", F.explode(months).alias("month")).withColumn("plan_date", F.last_day("month"))
    due = due.where((F.col("plan_date") >= F.col("start_date")) & (F.col("plan_date") < anchor)).select("plan_date", *KEY)
    dates = due.agg(F.collect_set("plan_date")).scalar()
    days = daily_demand(sales).withColumnRenamed("demand", "quantity")
    # Each sale day counts towards every later plan day, so only what a plan needs is repeated:
    # the days of the keys to plan, of whole products, and on which anything was sold.
    history = as_of_each(days.join(keys.select(*KEY).distinct(), list(KEY), "left_semi"), dates)
    by_product = as_of_each(days.groupBy("product", "sale_date").agg(exact_sum("quantity").alias("quantity")), dates)
    open_days = as_of_each(sales.select("sale_date").distinct(), dates)
    named = lambda df: df.withColumnRenamed("anchor", "plan_date")
    day = ["plan_date", *KEY]
    moving = F.col("category") != C.NON_MOVING

    demand = demand_as_of(due, sales, policy)
    total = F.col("rate") * policy.lead_time_days
    figures = named(trailing_seasonal_history(history, policy, open_days))
    points = demand.withColumns({"lead_time_demand": lead_time_total(total, policy), "current_stock": F.lit(0.0)})
    points = points.join(figures, day, "left").fillna(0.0, ["annual_sales", "recent_sales", "seasonal_avg_monthly"])
    points = reorder_points(points, policy, rounded=False).select(*day, F.col("reorder_point").alias("reorder_point_need"))

    known = demand.withColumn("forecast_qty", F.when(total > 0, total).otherwise(F.lit(float(policy.moq))))
    active = named(forward_features_history(history, KEY, policy)).where("has_seasonal or has_recent")
    buffer = buffer_needs(known.join(active, day), policy).where(moving).select(
        *day,
        (F.col("lead_time_demand") + F.col("safety_stock")).alias("buffer_need"),
        (F.col("lead_time_demand") / 2).alias("buffer_low"),
    )
    classes = named(intermittent_classes(forward_features_history(by_product, ("product",), policy), policy))
    products = intermittent_needs(known.join(classes, ["plan_date", "product"], "left"), policy).where(moving).select(
        *day, (F.col("lead_time_demand") + F.col("safety_stock")).alias("intermittent_need")
    )
    return points.join(buffer, day, "left").join(products, day, "left")


def order_quantity(name: str, stock: np.ndarray | float, needs: Mapping, moq: float) -> np.ndarray | float:
    """What a policy orders, for one key or for many."""
    need = np.asarray(needs[f"{name}_need"], float)
    if name == REORDER_POINT:
        quantity = np.rint(np.maximum(0.0, need - stock) * 100.0) / 100.0
    else:
        quantity = np.maximum(float(int(moq)), np.ceil(need - stock))
    if name == BUFFER:
        quantity = np.where(stock <= np.asarray(needs["buffer_low"], float), float(int(moq)), quantity)
    return np.where(np.isnan(need), 0.0, quantity)[()]


def _millionths(units: np.ndarray, kind: type) -> np.ndarray:
    counted = np.rint(units * UNIT)
    return counted.astype(kind) if kind is np.int64 else np.array([int(x) for x in counted], kind)


def _by_day(rows: Mapping[str, np.ndarray], days: range) -> Iterator[dict[str, np.ndarray]]:
    """The rows of each of the days."""
    order = np.argsort(rows["day"], kind="stable")
    rows = {c: v[order] for c, v in rows.items()}
    ends = np.searchsorted(rows["day"], np.arange(days.start, days.stop + 1))
    return ({c: v[i:j] for c, v in rows.items()} for i, j in zip(ends[:-1], ends[1:]))


def replay_all(
    name: str, start: np.ndarray, end: int, stock: np.ndarray, sold: Mapping[str, np.ndarray], due: Mapping[str, np.ndarray], policy: Policy
) -> dict[str, np.ndarray]:
    """Many keys under one policy, day by day: one total per key. ``start`` and ``stock`` have one
    value per key; ``sold`` (``key``, ``day``, ``demand``) and ``due`` (``key``, ``day`` and the
    needs) at most one row per key and day, with the key's place. Days are numbers."""
    n = len(start)
    most = np.nan_to_num(np.abs(due[f"{name}_need"])) + np.abs(stock[due["key"]]) + policy.moq + 1
    most = np.abs(stock) + np.bincount(sold["key"], np.abs(sold["demand"]), n) + np.bincount(due["key"], most, n)
    # Sums that a double could not hold are kept as Python's own numbers.
    kind = np.int64 if np.max(most * (end - start + 1)) * UNIT < 2**53 else object
    first, nothing = _millionths(stock, kind), np.zeros(n, kind)
    now, ordered, served, lost, held = (nothing.copy() for _ in range(5))
    arriving: dict[int, np.ndarray] = {}
    after = sold["day"] > start[sold["key"]]
    sold = {"key": sold["key"][after], "day": sold["day"][after], "demand": _millionths(sold["demand"][after], kind)}
    days = range(int(start.min()), end + 1)
    for day, sales, orders in zip(days, _by_day(sold, days), _by_day(due, days)):
        now += arriving.pop(day, nothing)
        wanted = nothing.copy()
        wanted[sales["key"]] = sales["demand"]
        taken = np.minimum(wanted, now)
        now -= taken
        served += taken
        lost += wanted - taken
        held += now
        # Until its first day a key has no stock, sales or orders.
        now = np.where(start == day, first, now)
        if len(key := orders["key"]):
            quantity = nothing.copy()
            quantity[key] = _millionths(order_quantity(name, (now[key] / UNIT).astype(float), orders, policy.moq), kind)
            arriving[day + policy.lead_time_days] = quantity
            ordered += quantity
    totals = {"ordered": ordered, "served": served, "lost": lost, "on_order": sum(arriving.values(), nothing), "final_stock": now}
    return {k: (v / UNIT).astype(float) for k, v in totals.items()} | {"average_stock": (held / (end - start) / UNIT).astype(float)}


def replay(name: str, start: int, end: int, stock: int, sold: dict[int, int], needs: dict[int, dict], policy: Policy) -> dict:
    """:func:`replay_all` for one key. Quantities are in millionths."""
    rows = lambda days, **more: {"key": np.zeros(len(days), int), "day": np.array(list(days), int)} | more
    due = rows(needs, **{c: np.array([row.get(c) for row in needs.values()], float) for c in NEEDS})
    demand = np.array(list(sold.values()), float) / UNIT
    totals = replay_all(name, np.array([start]), end, np.array([stock / UNIT]), rows(sold, demand=demand), due, policy)
    return {k: float(v[0]) for k, v in totals.items()}


def policy_simulation(sales: DataFrame, reports: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per policy and key: what would have been ordered, served and lost from the
    key's first reported stock to the latest sale, and the stock at the end of a day on
    average. At every month end each policy orders from the sales until then and from its own
    stock; an order arrives after the lead time. ``reports`` is the stock history."""
    keys = first_stock(reports, sales).checkpoint()
    number = lambda c: F.datediff(c, F.lit("1970-01-01"))
    sold = daily_demand(sales).select(*KEY, number("sale_date").alias("day"), "demand")
    needs = order_needs(keys, sales, policy).withColumn("day", number("plan_date")).drop("plan_date")
    start = keys.select(*KEY, "start_date", "start_stock", number("start_date").alias("day"), number(bound_values(sales)[1]).alias("last_day"))
    rows = start.unionByName(sold.join(keys.select(*KEY), list(KEY), "left_semi"), allowMissingColumns=True)
    rows = rows.unionByName(needs.withColumn("due", F.lit(True)), allowMissingColumns=True)

    def simulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, starts in whole_series(batches, KEY, ROWS_AT_ONCE):
            columns = {c: some[c].to_numpy() for c in ("day", "last_day", "demand", "due", *NEEDS)}
            columns["key"] = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(some)))
            where = lambda known, *names: {c: columns[c][known] for c in ("key", "day", *names)}
            # Each key has one row for its start.
            first = np.flatnonzero(~np.isnan(columns["last_day"].astype(float)))
            same = some.select([*KEY, "start_date", "start_stock"]).take(pa.array(first))
            sold = where(~np.isnan(columns["demand"].astype(float)), "demand")
            due = where(some["due"].is_valid().to_numpy(), *NEEDS)
            span = columns["day"][first], int(columns["last_day"][first[0]]), same["start_stock"].to_numpy()
            for name in (REORDER_POINT, BUFFER, INTERMITTENT):
                out = same.append_column("policy", pa.array([name] * len(same)))
                for column, total in replay_all(name, *span, sold, due, policy).items():
                    out = out.append_column(column, pa.array(total))
                yield from out.select(names).to_batches()

    names = [column.split()[0] for column in RESULT.split(", ")]
    return by_series(rows, *KEY).sortWithinPartitions(*KEY).mapInArrow(simulate, RESULT)
