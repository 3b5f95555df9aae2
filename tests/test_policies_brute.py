"""The buffer and intermittent policies recomputed in plain Python from the raw
tables, written from the rules alone (Croston smoothing included)."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pyarrow.parquet as pq

from replenish.plans import jobs
from tests.test_hub_order_brute import MOQ, MULTIPLIERS, lines_of, rnd, stock_of, title_runs

MULT = {**MULTIPLIERS, "Default": 1.0}


def month_shift(d, months):
    y, m = divmod(d.year * 12 + d.month - 1 + months, 12)
    return dt.date(y, m + 1, 1)


def forward(lines, grain):
    """Per grain: (seasonal_avg or None, recent units or None)."""
    anchor = max(l[0] for l in lines)
    per_year = defaultdict(lambda: defaultdict(list))
    recent = defaultdict(list)
    for k in (1, 2, 3):
        start = dt.date(anchor.year - k, anchor.month, 1)
        end = month_shift(start, 3)
        start, end = min(start, anchor), min(end, anchor)
        for l in lines:
            if start <= l[0] <= end:
                per_year[grain(l)][k].append(l[3])
    for l in lines:
        if l[0] >= anchor - dt.timedelta(365):
            recent[grain(l)].append(l[3])
    out = {}
    for g in set(per_year) | set(recent):
        totals = [math.fsum(v) for _, v in sorted(per_year[g].items())]
        out[g] = (sum(totals) / len(totals) if totals else 0.0, math.fsum(recent.get(g, [])))
    return out


def buffer_class(seasonal, recent):
    annualized = recent
    if seasonal == 0 and recent == 0:
        return "Non-Moving"
    if recent >= 1.5:
        return "Ultra-Fast-Moving"
    if annualized > 1001:
        return "Fast-Moving"
    if annualized > 501:
        return "Trending"
    if seasonal >= 2:
        return "Seasonal"
    if 101 < annualized <= 500:
        return "Medium-Demand"
    if annualized <= 100:
        return "Slow-Moving"
    return "Default"


def intermittent_class(seasonal, recent):
    annualized = recent
    if seasonal == 0 and recent == 0:
        return "Non-Moving"
    if seasonal >= 2:
        return "Seasonal"
    if annualized > 501:
        return "Fast-Moving"
    if 101 < annualized <= 500:
        return "Medium-Demand"
    if annualized <= 100:
        return "Slow-Moving"
    if recent >= 1.5:
        return "Trending"
    return "Default"


def smoothed(values):
    best = None
    for k in range(10, 31):
        a = k / 100.0
        level, sse = values[0], 0.0
        for x in values[1:]:
            err = x - level
            sse = sse + err * err
            level = a * x + (1.0 - a) * level
        if best is None or sse < best[0]:
            best = (sse, level)
    return best[1]


def croston_totals(lines, stock):
    first = min(l[0] for l in lines)
    daily = defaultdict(lambda: defaultdict(list))
    for l in lines:
        daily[(l[1], l[2])][l[0]].append(l[3])
    out = {}
    for key in stock:
        days = sorted((d, math.fsum(q)) for d, q in daily.get(key, {}).items())
        days = [(d, q) for d, q in days if q != 0]
        if not days:
            rate = 0.0
        else:
            gaps = [float((days[0][0] - first).days + 1)] + [float((b[0] - a[0]).days) for a, b in zip(days, days[1:])]
            rate = smoothed([q for _, q in days]) / smoothed(gaps)
        total = 0.0
        for _ in range(45):
            total += rate
        out[key] = total
    return out


def forecast_totals(rows):
    per = {}
    for r in rows:
        key = ((r["product"] or "").strip().upper(), title_runs((r["location"] or "").strip()))
        values = per.setdefault(key, [])
        y = r["yhat"]
        if y is not None and not math.isnan(y):
            values.append(y)
    return {k: (MOQ if not v or sum(sorted(v)) <= 0 else sum(sorted(v))) for k, v in per.items()}


def test_intermittent_plan_by_hand(spark, data_dir):
    for sf in ("sf0.001", "sf0.01", "odd"):
        root = f"{data_dir}/{sf}"
        lines = lines_of(pq.read_table(f"{root}/vouchers.parquet").to_pylist())
        stock = stock_of(pq.read_table(f"{root}/stock_exports.parquet").to_pylist())
        classes = {p: intermittent_class(s, r) for p, (s, r) in forward(lines, lambda l: l[1]).items()}
        totals = croston_totals(lines, stock)
        expected = {}
        for key, current in stock.items():
            cat = classes.get(key[0])
            mult = 1.0 if cat is None else MULT[cat]
            cat = cat or "Non-Moving"
            fq = MOQ if totals[key] <= 0 else totals[key]
            ltd = rnd(fq * mult, 2)
            safety = rnd(ltd * (0.5 if cat == "Fast-Moving" else 0.2), 2)
            qty = 0 if cat == "Non-Moving" else max(30, math.ceil(ltd + safety - current))
            expected[key] = (current, cat, ltd, qty)
        got = {(r.product, r.location): (r.current_stock, r.category, r.lead_time_demand, r.reorder_qty)
               for r in jobs.run_intermittent_plan(spark, root).collect()}
        assert got == expected, sf


def test_buffer_plan_by_hand(spark, data_dir):
    for sf in ("sf0.001", "sf0.01", "odd"):
        root = f"{data_dir}/{sf}"
        lines = lines_of(pq.read_table(f"{root}/vouchers.parquet").to_pylist())
        stock = stock_of(pq.read_table(f"{root}/stock_exports.parquet").to_pylist())
        fc = forecast_totals(pq.read_table(f"{root}/planner_forecasts.parquet").to_pylist())
        expected = {}
        for key, (seasonal, recent) in forward(lines, lambda l: (l[1], l[2])).items():
            cat = buffer_class(seasonal, recent)
            current = stock.get(key, 0.0)
            if key in fc:
                ltd = rnd(fc[key] * MULT[cat], 2)
                ss = 0.1 * ltd
                if cat == "Non-Moving":
                    qty = 0
                elif current <= ltd / 2:
                    qty = 30
                else:
                    qty = max(30, math.ceil(ltd + ss - current))
            else:
                ltd = ss = None
                qty = 0 if cat == "Non-Moving" else None
            expected[key] = (current, cat, seasonal, recent, ltd, ss, qty, MULT[cat])
        got = {(r.product, r.location): (r.current_stock, r.category, r.seasonal_avg, r.recent_sales, r.lead_time_demand,
                                         r.safety_stock, r.reorder_qty, r.multiplier)
               for r in jobs.run_buffer_plan(spark, root).collect()}
        assert got == expected, sf
