"""The seasonal model recovers planted components, and the Spark job gives one
forecast per stocked key with its route."""

from __future__ import annotations

import datetime as dt

import numpy as np

from replenish.config import DEFAULT_POLICY
from replenish.operators.seasonal import Days, fit_all, fit_series, forecast_seasonal, forecast_seasonal_daily


def planted(days: np.ndarray, holiday: np.ndarray) -> np.ndarray:
    trend = 20.0 + 0.01 * (days - 18000.0)
    weekly = 0.25 * np.sin(2 * np.pi * days / 7.0)
    return trend * (1.0 + weekly + 0.5 * holiday)


def test_recovers_trend_weekly_and_holiday():
    rng = np.random.default_rng(7)
    days = np.arange(18000.0, 18000.0 + 3 * 365)
    hol_days = {18000 + 365 * k + d for k in range(4) for d in (100, 101)}
    hol = np.array([[1.0] if d in hol_days else [0.0] for d in days])
    y = planted(days, hol[:, 0]) + rng.normal(0, 0.3, len(days))
    future = np.arange(days.max() + 1, days.max() + 1 + 120)
    fhol = np.array([[1.0] if d in hol_days else [0.0] for d in future])
    pred = fit_series(days, y, np.ones_like(y), np.zeros_like(y), float(np.abs(y).max()), hol, future, fhol)
    truth = planted(future, fhol[:, 0])
    assert np.max(np.abs(pred - truth) / truth) < 0.1
    lifted = fhol[:, 0] == 1
    assert lifted.any() and np.all(pred[lifted] > 1.3 * np.median(pred[~lifted]))


def test_effects_of_fixed_size_on_a_changing_trend():
    days = np.arange(18000.0, 18000.0 + 4 * 365)
    truth = lambda at: 5.0 + 0.02 * (at - 18000.0) + 3.0 * np.sin(2 * np.pi * at / 7.0)
    future = np.arange(days.max() + 1, days.max() + 46)
    none = lambda x: np.zeros((len(x), 0))
    error = {}
    for mode in ("additive", "multiplicative"):
        y = truth(days)
        policy = DEFAULT_POLICY.with_(seasonality=mode)
        pred = fit_series(days, y, np.ones_like(y), np.zeros_like(y), float(y.max()), none(days), future, none(future), policy)
        error[mode] = np.max(np.abs(pred - truth(future)))
    assert error["additive"] < 0.5 < error["multiplicative"]


def test_day_rows_give_the_fit_of_their_lines():
    rng = np.random.default_rng(5)
    lines = np.sort(rng.integers(0, 500, 900)).astype(float)
    sold = rng.integers(1, 9, 900).astype(float)
    days, at, n = np.unique(lines, return_inverse=True, return_counts=True)
    mean = np.bincount(at, sold) / n
    within = np.bincount(at, (sold - mean[at]) ** 2)
    future = np.arange(500.0, 545.0)
    none = lambda x: np.zeros((len(x), 0))
    by_line = fit_series(lines, sold, np.ones(900), np.zeros(900), 8.0, none(lines), future, none(future))
    by_day = fit_series(days, mean, n.astype(float), within, 8.0, none(days), future, none(future))
    assert np.allclose(by_line, by_day)


def test_one_forecast_per_stocked_key(spark):
    d0 = dt.date(2024, 1, 1)
    lines = []
    for i in range(0, 400, 3):
        lines.append((d0 + dt.timedelta(i), "BUSY", "Main Location", float(1 + i % 5), "f"))
    lines.append((d0, "ONCE", "Main Location", 2.0, "f"))
    lines.append((d0, "SAMEDAY", "Main Location", 2.0, "f"))
    lines.append((d0, "SAMEDAY", "Main Location", 3.0, "f"))
    lines.append((d0, "GIFT BAG", "Main Location", 2.0, "f"))
    lines.append((d0 + dt.timedelta(1), "GIFT BAG", "Main Location", 2.0, "f"))
    sales = spark.createDataFrame(lines, "sale_date date, product string, location string, quantity double, source_file string")
    stock = spark.createDataFrame(
        [(p, "Main Location", 5.0) for p in ("BUSY", "ONCE", "SAMEDAY", "GIFT BAG", "NEVER")],
        "product string, location string, current_stock double",
    )
    holidays = spark.createDataFrame([("Fest", d0 + dt.timedelta(200), -1, 1)], "holiday string, ds date, lower_window int, upper_window int")
    got = {r.product: (r.reason, r.forecast_qty) for r in forecast_seasonal(sales, stock, holidays).collect()}
    assert got["ONCE"] == ("short_history", 30.0)
    assert got["NEVER"] == ("no_sales", 30.0)
    assert got["GIFT BAG"] == ("excluded", 30.0)
    assert got["SAMEDAY"] == ("fit_failed", 30.0)
    assert got["BUSY"][0] == "fit" and got["BUSY"][1] >= 30.0
    daily = forecast_seasonal_daily(sales, stock, holidays, grain="daily").where("product = 'BUSY'").collect()
    assert len(daily) == 45 and min(r.ds for r in daily) == d0 + dt.timedelta(400 - 1 - (399 % 3) + 1)


def test_sparse_series_do_not_run_away():
    """Made-up sparse series: a few units now and then, and isolated spikes."""
    for seed in range(20):
        rng = np.random.default_rng(seed)
        days = np.arange(19000.0, 19000.0 + rng.integers(60, 1500))
        y = np.where(rng.random(len(days)) < 0.05, rng.integers(1, 4, len(days)), 0).astype(float)
        y[[0, len(days) // 2, -20]] = 1.0, 60.0, 55.0
        future = np.arange(days.max() + 1, days.max() + 46)
        none = lambda x: np.zeros((len(x), 0))
        pred = fit_series(days, y, np.ones_like(y), np.zeros_like(y), 60.0, none(days), future, none(future))
        assert np.maximum(pred, 0).sum() < 2 * y.sum()


def test_series_fitted_together_equal_each_alone():
    """Made-up series of many lengths, one of a single day and one without sales."""
    rng, series = np.random.default_rng(11), []
    for n in (900, 1, 40, 3, 300, 60, 2):
        days = np.sort(rng.choice(np.arange(19000.0, 20200.0), n, replace=False))
        series.append((days, rng.integers(1, 9, n) * float(n != 60), rng.integers(1, 4, n).astype(float), rng.random((n, 2)).round()))
    future = np.arange(20200.0, 20245.0)
    ahead = rng.random((45, 2)).round()
    ends = np.cumsum([0, *(len(x[0]) for x in series)])
    days, y, w, holidays = (np.concatenate(x) for x in zip(*series))
    settings = [DEFAULT_POLICY, DEFAULT_POLICY.with_(seasonality="additive", holiday_prior=10.0)]
    later = Days(np.tile(future, 7), np.tile(ahead, (7, 1)), np.arange(8) * 45)
    scale = np.array([x[1].max() for x in series])
    got = fit_all(Days(days, holidays, ends), y, w, np.zeros(len(y)), scale, later, settings).reshape(2, 7, 45)
    for policy, found in zip(settings, got):
        for (d, units, n, special), top, pred in zip(series, scale, found):
            if len(d) == 1:
                assert np.isnan(pred).all()
            else:
                assert np.allclose(pred, fit_series(d, units, n, np.zeros(len(d)), top, special, future, ahead, policy))
