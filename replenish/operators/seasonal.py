"""Seasonal demand model per series, after Taylor and Letham, "Forecasting at
Scale", The American Statistician 72(1), 2018.

    y(t) = trend(t) × (1 + X(t)·β)    or, with additive seasonality,
    y(t) = trend(t) + X(t)·β

The trend is piecewise linear with up to 25 changepoints in the first 80% of
the history and a Laplace prior on the slope changes; ``X`` holds yearly Fourier
terms of order 10, weekly terms of order 3 and one indicator per holiday and day
of its window, with normal priors. Time is scaled to 0..1 and ``y`` is divided by
its maximum. The trend is fitted first and the effects then relative to it. Fitted
together, they are not told apart on sparse series: effects near zero on the many
empty days let the trend grow without bound.

Spark does the data work: routing, per-day aggregation, the holiday calendar and
the forecast horizon are DataFrame operations, and the series of a partition are
fitted some at a time, as stacks of small matrices. A series reaches its task as one row per
day (count, mean, maximum and squared deviations of that day's lines), so its size
is bounded by the calendar, not by how busy the product is, and the fit is the same
as with one row per line.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.config import DEFAULT_POLICY, Policy
from replenish.functions.numeric import exact_double_sum, exact_sum
from replenish.operators.features import KEY, bound_values
from replenish.operators.partitioning import by_series, series_starts
from replenish.operators.forecast import FIT, forecast_routing, holiday_calendar, lead_time_total

FIT_FAILED = "fit_failed"

# Number and range of changepoints, scale of the normal prior on the trend's offset
# and slope, and periods of the yearly and weekly terms with their orders.
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
TREND_PRIOR = 5.0
YEARLY = (365.25, 10)
WEEKLY = (7.0, 3)
NOISE_FLOOR = 1e-4
# The trend is solved again with new weights until it moves by less than this.
TOLERANCE = 1e-4
MAX_ROUNDS = 2000
# Days whose series are fitted together.
DAYS_AT_ONCE = 30_000

OUTPUT_SCHEMA = "product string, location string, ds date, yhat double, status string, setting int"


class Days(NamedTuple):
    """Days of several series in one line: ``bounds[i]:bounds[i + 1]`` are those of series i.
    ``holidays`` has one column per name, 1 where the day has it."""

    day: np.ndarray
    holidays: np.ndarray
    bounds: np.ndarray

    def spread(self, values: np.ndarray) -> np.ndarray:
        """One value of each series on all its days."""
        return np.repeat(values, np.diff(self.bounds), axis=0)

    def reduced(self, how: np.ufunc, values: np.ndarray) -> np.ndarray:
        """One value for each series, 0 for one without days."""
        out, some = np.zeros(len(self.bounds) - 1), np.diff(self.bounds) > 0
        if some.any():
            out[some] = how.reduceat(values, self.bounds[:-1][some])
        return out


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    k = np.arange(1, order + 1)
    angle = 2.0 * np.pi * np.outer(days / period, k)
    return np.hstack([np.sin(angle), np.cos(angle)])


def _effects(at: Days) -> np.ndarray:
    days, place = np.unique(at.day, return_inverse=True)
    return np.hstack([np.hstack([_fourier(days, *YEARLY), _fourier(days, *WEEKLY)])[place], at.holidays])


def _changepoints(t: np.ndarray) -> np.ndarray:
    """Changepoints at even shares of the early days; those that a short history lacks are never reached."""
    early = np.unique(t[t <= CHANGEPOINT_RANGE])
    n = min(MAX_CHANGEPOINTS, max(len(early) - 1, 0))
    out = np.full(MAX_CHANGEPOINTS, np.inf)
    if n:
        out[:n] = np.interp(np.linspace(0, len(early) - 1, n + 2)[1:-1], np.arange(len(early)), early)
    return out


def _solve(a: np.ndarray, b: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Solves one penalised system for each series, with NaN for a singular one."""
    a, k = a.copy(), np.arange(a.shape[1])
    a[:, k, k] += penalty
    try:
        return np.linalg.solve(a, b[..., None])[..., 0]
    except np.linalg.LinAlgError:
        if len(a) == 1:
            return np.full(b.shape, np.nan)
        return np.concatenate([_solve(a[i : i + 1], b[i : i + 1], np.zeros(1)) for i in range(len(a))])


def _normal(x: np.ndarray, w: np.ndarray, y: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weighted normal equations of each series."""
    xw, n = x * w[:, None], x.shape[1]
    lhs, rhs = np.empty((len(bounds) - 1, n, n)), np.empty((len(bounds) - 1, n))
    for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
        np.matmul(xw[start:end].T, x[start:end], out=lhs[i])
        np.matmul(y[start:end], xw[start:end], out=rhs[i])
    return lhs, rhs


def _fit_trends(lhs: np.ndarray, rhs: np.ndarray, noise: np.ndarray, changepoint_prior: float) -> np.ndarray:
    """Penalised least squares, reweighted until each series settles on the Laplace prior's
    optimum; NaN for those that do not."""
    out, left = np.full(rhs.shape, np.nan), np.arange(len(rhs))
    theta, penalty = np.zeros(rhs.shape), np.full(rhs.shape, TREND_PRIOR**-2)
    for _ in range(MAX_ROUNDS):
        if not len(left):
            break
        penalty[:, 2:] = 1.0 / (changepoint_prior * np.sqrt(theta[:, 2:] ** 2 + 1e-6))
        new = _solve(lhs, rhs, noise[:, None] * penalty)
        settled = np.max(np.abs(new - theta), axis=1) < TOLERANCE
        theta = new
        if settled.any():
            out[left[settled]] = new[settled]
            left, lhs, rhs, noise, theta, penalty = (x[~settled] for x in (left, lhs, rhs, noise, theta, penalty))
    return out


def fit_all(
    past: Days, y: np.ndarray, w: np.ndarray, within: np.ndarray, scale: np.ndarray, future: Days, settings: Sequence[Policy]
) -> np.ndarray:
    """Fits many series at once under each of the settings: one row of predictions for all
    ``future`` days per setting, NaN for a series that cannot be fitted. ``y`` is the mean of
    each past day, ``w`` its number of observations, ``within`` the sum of their squared
    deviations from the mean; ``scale`` has one value per series."""
    t0 = past.reduced(np.minimum, past.day)
    span = past.reduced(np.maximum, past.day) - t0
    empty, usable = scale <= 0, (scale > 0) & (span > 0)
    scale, span = np.where(usable, scale, 1.0), np.where(usable, span, 1.0)
    since = lambda at: (at.day - at.spread(t0)) / at.spread(span)
    t = since(past)
    points = np.array([_changepoints(t[i:j]) for i, j in zip(past.bounds[:-1], past.bounds[1:])]).reshape(-1, MAX_CHANGEPOINTS)
    design = lambda at, t: np.hstack([np.ones((len(t), 1)), t[:, None], np.maximum(t[:, None] - at.spread(points), 0.0)])
    past_trend, future_trend = design(past, t), design(future, since(future))
    past_effects, future_effects = _effects(past), _effects(future)

    ys = y / past.spread(scale)
    total = np.maximum(past.reduced(np.add, w), 1e-300)
    mean = past.reduced(np.add, w * ys) / total
    noise = (past.reduced(np.add, w * (ys - past.spread(mean)) ** 2) + past.reduced(np.add, within) / scale**2) / total
    noise = np.maximum(noise, NOISE_FLOOR)
    trend_equations = _normal(past_trend, w, ys, past.bounds)
    squares: dict[tuple, np.ndarray] = {}
    trends: dict[float, np.ndarray] = {}

    out = np.empty((len(settings), len(future.day)))
    for row, policy in zip(out, settings):
        if policy.changepoint_prior not in trends:
            trends[policy.changepoint_prior] = _fit_trends(*trend_equations, noise, policy.changepoint_prior)
        theta = trends[policy.changepoint_prior]
        level = lambda at, x: np.maximum(np.einsum("ij,ij->i", x, at.spread(theta)), 0.0)
        g, ahead = level(past, past_trend), level(future, future_trend)
        # What one unit of an effect is worth on a day.
        weight = {"multiplicative": lambda trend: trend, "additive": np.ones_like}[policy.seasonality]
        same = policy.changepoint_prior, policy.seasonality
        if same not in squares:
            squares[same] = _normal(past_effects * weight(g)[:, None], w, ys - g, past.bounds)
        prior = np.full(past_effects.shape[1], policy.seasonal_prior)
        prior[len(prior) - past.holidays.shape[1] :] = policy.holiday_prior
        beta = _solve(*squares[same], noise[:, None] / prior**2)
        row[:] = future.spread(scale) * (ahead + weight(ahead) * np.einsum("ij,ij->i", future_effects, future.spread(beta)))
        failed = ~usable | (future.reduced(np.add, (~np.isfinite(row)).astype(float)) > 0)
        row[future.spread(failed)] = np.nan
        row[future.spread(empty)] = 0.0
    return out


def fit_series(
    days: np.ndarray,
    y: np.ndarray,
    w: np.ndarray,
    within: np.ndarray,
    scale: float,
    holidays: np.ndarray,
    future_days: np.ndarray,
    future_holidays: np.ndarray,
    policy: Policy = DEFAULT_POLICY,
) -> np.ndarray:
    """:func:`fit_all` for one series. Raises ``ValueError`` when it cannot be fitted."""
    past = Days(days, holidays, np.array([0, len(days)]))
    future = Days(future_days, future_holidays, np.array([0, len(future_days)]))
    pred = fit_all(past, y, w, within, np.array([scale]), future, [policy])[0]
    if np.isnan(pred).any():
        raise ValueError("the series cannot be fitted")
    return pred


def _indicators(day: np.ndarray, calendar: list[dict]) -> np.ndarray:
    """One row per day and one column per name: 1 where the day has it."""
    column = {name: i for i, name in enumerate(sorted({h["name"] for h in calendar}))}
    out = np.zeros((len(day), len(column)))
    for h in calendar:
        out[day == h["day"], column[h["name"]]] = 1.0
    return out


def _predicted(rows: pa.Table, starts: np.ndarray, settings: Sequence[Policy]) -> Iterator[pa.RecordBatch]:
    """The future days of whole series under each of the settings."""
    n = rows["days"].to_numpy()
    first = np.cumsum(n) - n
    of = np.repeat(np.arange(len(n)), n)
    since = np.arange(len(of)) - first[of]
    day, ahead = rows["day"].to_numpy()[of] + since, rows["is_future"].to_numpy()[of]
    numbers = {c: rows[c].to_numpy().astype(float)[of] for c in ("y", "w", "within", "ymax")}
    for c in ("y", "ymax"):
        numbers[c][since > 0] = 0.0
    # Each series has one row for its future days, and all of these have the same calendar.
    holidays = _indicators(day, rows["holidays"].drop_null()[0].as_py())
    holidays = holidays[:, holidays[~ahead].any(axis=0)]

    def days(which: np.ndarray) -> Days:
        bounds = np.concatenate([[0], np.cumsum(which)])[np.append(first[starts], len(which))]
        return Days(day[which].astype(float), holidays[which], bounds)

    past, future = days(~ahead), days(ahead)
    y, w, within, top = (numbers[c][~ahead] for c in ("y", "w", "within", "ymax"))
    found = rows.select(list(KEY)).take(pa.array(of[ahead])).append_column("ds", pa.array(day[ahead].astype(np.int32)).cast(pa.date32()))
    for setting, yhat in enumerate(fit_all(past, y, w, within, past.reduced(np.maximum, top), future, settings)):
        failed = np.isnan(yhat)
        out = found.append_column("yhat", pa.array(yhat, mask=failed)).append_column("status", pa.array(np.where(failed, FIT_FAILED, FIT)))
        yield from out.append_column("setting", pa.array(np.full(len(yhat), setting, np.int32))).to_batches()


def _some_at_a_time(rows: pa.Table, starts: np.ndarray, settings: Sequence[Policy]) -> Iterator[pa.RecordBatch]:
    """:func:`_predicted` for whole series of about ``DAYS_AT_ONCE`` days together."""
    before = np.concatenate([[0], np.cumsum(rows["days"].to_numpy())])[starts]
    cuts = np.flatnonzero(np.diff(before // DAYS_AT_ONCE, prepend=-1))
    ends = np.append(starts, len(rows))
    for i, j in zip(cuts, np.append(cuts[1:], len(starts))):
        yield from _predicted(rows[ends[i] : ends[j]], starts[i:j] - starts[i], settings)


def model_input(
    sales: DataFrame,
    stock: DataFrame,
    holidays: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    grain: str = "line",
    origin: Column | None = None,
    routing: DataFrame | None = None,
) -> DataFrame:
    """History and horizon of every key routed to a fit (``routing`` as
    computed by :func:`forecast_routing`, computed here when not given).

    A row stands for ``days`` days from ``day`` on, all but the first without sales, so that
    zero days and the horizon are only spelt out where a series is fitted. The row of the
    horizon carries the calendar of holidays.

    ``grain="line"``: one row per sale day with the day's line count as weight
    and mean line quantity as target, the horizon starting after each key's last
    sale, or after ``origin``. ``grain="daily"``: daily totals with zero days from the key's first sale
    to the anchor, the horizon starting after the anchor for every key; a date
    ``origin`` (a literal or a scalar) moves it (a backtest fits
    up to a cut-off and forecasts the days after it)."""
    routing = forecast_routing(stock, sales, policy) if routing is None else routing
    fit_keys = routing.where(F.col("reason") == FIT).select(*KEY)
    # Lines are combined before they are shuffled; the keys then meet one row per day.
    per_day = sales.groupBy(*KEY, "sale_date").agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum("quantity").alias("total"),
        exact_sum(F.col("quantity") * F.col("quantity")).alias("squares"),
        F.max("quantity").alias("top"),
    )
    per_day = per_day.join(fit_keys, list(KEY), "left_semi")
    number = lambda date: F.datediff(date, F.lit("1970-01-01"))
    sold, total, n = F.col("sale_date"), F.col("total"), F.col("n")
    later = F.lead("sale_date").over(Window.partitionBy(*KEY).orderBy("sale_date"))
    if grain == "line":
        origin = sold if origin is None else origin
        within = F.greatest(F.col("squares") - total * total / n, F.lit(0.0))
        figures = {"days": F.lit(1), "y": total / n, "w": n.cast("double"), "within": within, "ymax": F.col("top")}
    elif grain == "daily":
        origin = bound_values(sales)[1] if origin is None else origin
        per_day = per_day.where(sold <= origin)
        until = F.coalesce("later", F.date_add("origin", 1))
        figures = {"days": F.datediff(until, sold), "y": total, "w": F.lit(1.0), "within": F.lit(0.0), "ymax": F.abs(total)}
    else:
        raise ValueError(f"unknown grain {grain!r}")
    ahead = {"days": F.lit(policy.lead_time_days)} | {c: F.lit(0.0) for c in ("y", "w", "within", "ymax")}
    row = lambda future, day, of: F.struct(F.lit(future).alias("is_future"), day.alias("day"), *(c.alias(name) for name, c in of.items()))
    past, future = row(False, number(sold), figures), row(True, number(F.col("origin")) + 1, ahead)
    rows = per_day.withColumns({"later": later, "origin": origin})
    rows = rows.select(*KEY, F.inline(F.when(F.col("later").isNull(), F.array(past, future)).otherwise(F.array(past))))
    # A calendar is small: a few holidays a year, each a few days wide.
    special = F.struct(number(F.col("ds")).alias("day"), F.concat_ws("|", "holiday", F.col("day_offset").cast("string")).alias("name"))
    calendar = holiday_calendar(holidays).where("ds IS NOT NULL").agg(F.collect_set(special)).scalar()
    return rows.withColumn("holidays", F.when(F.col("is_future"), calendar))


def fitted(rows: DataFrame, settings: Sequence[Policy]) -> DataFrame:
    """Daily predictions for every key of :func:`model_input` under each of the settings,
    told apart by ``setting``, the place in the list. A key's history reaches its task once,
    and a task fits the keys of some thousand days together."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            kept.append(batch)
            if sum(pc.sum(x["days"]).as_py() or 0 for x in kept) >= DAYS_AT_ONCE:
                rows = pa.Table.from_batches(kept)
                starts = series_starts(rows, KEY)
                if len(starts) > 1:
                    # The last series may go on in the next batch.
                    yield from _some_at_a_time(rows[: starts[-1]], starts[:-1], settings)
                    kept = rows[starts[-1] :].to_batches()
        rows = pa.Table.from_batches(kept) if kept else []
        if len(rows):
            yield from _some_at_a_time(rows, series_starts(rows, KEY), settings)

    columns = [*KEY, "is_future", "day", "days", "y", "w", "within", "ymax", "holidays"]
    ordered = by_series(rows.select(*columns), *KEY).sortWithinPartitions(*KEY, "is_future", "day")
    return ordered.mapInArrow(fit, OUTPUT_SCHEMA)


def lead_time_totals(daily: DataFrame, *grain: str) -> DataFrame:
    """Per ``grain``: whether the fit ``failed`` (1 or 0), and the ``total`` of the days, each floored at 0."""
    return daily.groupBy(*grain).agg(
        F.max(F.when(F.col("status") == FIT_FAILED, 1).otherwise(0)).alias("failed"),
        exact_double_sum(F.greatest(F.col("yhat"), F.lit(0.0))).alias("total"),
    )


def forecast_seasonal_daily(
    sales: DataFrame,
    stock: DataFrame,
    holidays: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    grain: str = "line",
    origin: Column | None = None,
    routing: DataFrame | None = None,
) -> DataFrame:
    """Daily predictions for the lead time of every key routed to a fit, with a
    ``status`` of ``fit`` or ``fit_failed`` (then ``yhat`` is null)."""
    rows = model_input(sales, stock, holidays, policy, grain, origin, routing)
    return fitted(rows, [policy]).drop("setting")


def forecast_seasonal(
    sales: DataFrame,
    stock: DataFrame,
    holidays: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    grain: str = "line",
) -> DataFrame:
    """Exactly one lead-time forecast per stocked key: the model total (days
    floored at 0, summed, rounded, at least the MOQ unless 0) for fitted keys, and
    the MOQ with the route's reason for every other key, including failed fits."""
    routing = forecast_routing(stock, sales, policy)
    daily = forecast_seasonal_daily(sales, stock, holidays, policy, grain, routing=routing)
    totals = lead_time_totals(daily, *KEY)
    j = routing.join(totals, list(KEY), "left")
    failed = (F.col("reason") == FIT) & (F.col("failed") == 1)
    modelled = (F.col("reason") == FIT) & (F.col("failed") == 0)
    qty = F.when(modelled, lead_time_total(F.col("total"), policy)).otherwise(F.lit(float(policy.moq)))
    reason = F.when(failed, F.lit(FIT_FAILED)).otherwise(F.col("reason"))
    return j.select(*KEY, qty.alias("forecast_qty"), reason.alias("reason"))
