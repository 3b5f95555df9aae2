"""The flagship chain recomputed row by row in plain Python from the raw tables,
written from the rules alone (not from the Spark code or its SQL statement):
sales lines, stock, lead-time forecasts, features and classes, the location
plan and the hub order."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import regex

from replenish.plans import jobs

UNKNOWN_PRODUCT, UNKNOWN_LOCATION, HUB, MOQ = "Unknown_Product", "Unknown_Godown", "Main Location", 30.0
MULTIPLIERS = {"Non-Moving": 0.0, "Slow-Moving": 0.5, "Medium-Demand": 0.75, "Fast-Moving": 1.5,
               "Ultra-Fast-Moving": 2.0, "Trending": 1.75, "Seasonal": 1.25, "New-Product": 1.0}


def clean_product(raw):
    text = "" if raw is None else regex.sub(r"[^\p{L}\p{N}_\s-]", "", raw)
    text = text.replace("_", " ").strip().upper()
    return text or UNKNOWN_PRODUCT


def title_runs(text):
    return regex.sub(r"\p{L}+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), text)


def clean_location(raw):
    text = "" if raw is None else raw.replace(".xml", "").replace("_", " ").strip()
    return title_runs(text) or UNKNOWN_LOCATION


def sale_date(text):
    if text is None or not regex.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


def sales_qty(text):
    m = None if text is None else regex.search(r"[0-9]+\.?[0-9]*|\.[0-9]+", text)
    return float(m.group(0)) if m else None


def stock_qty(text):
    m = None if text is None else regex.search(r"-?[0-9]+\.?[0-9]*", text)
    return max(0.0, float(m.group(0))) if m else 0.0


def rnd(x, d):
    return float(np.rint(x * 10.0**d) / 10.0**d)


def lines_of(vouchers):
    out = set()
    for v in vouchers:
        d = sale_date(v["voucher_date"])
        if d is None:
            continue
        for e in v["entries"] or []:
            if e is None:
                continue
            godowns = [g for g in (e["godowns"] or []) if g]
            raw_loc = godowns[0] if godowns else (v["cost_centre"] or None)
            q = sales_qty(e["actual_qty"])
            if q is None or q == 0:
                continue
            out.add((d, clean_product(e["stock_item_name"]), clean_location(raw_loc), q, v["source_file"]))
    return out


def stock_of(exports):
    stock = defaultdict(list)
    for x in exports:
        name = x["file_name"]
        stem = name[: name.rfind(".xml")] + name[name.rfind(".xml") + 4:] if ".xml" in name else name
        loc = clean_location(stem)
        names, qtys = x["item_names"] or [], x["closing_qtys"] or []
        for raw_name, raw_qty in zip(names, qtys):
            stock[(clean_product(raw_name), loc)].append(stock_qty(raw_qty))
    return {k: math.fsum(v) for k, v in stock.items()}


def forecasts_of(rows):
    per = defaultdict(list)
    for r in rows:
        key = ((r["product"] or "").strip().upper(), title_runs((r["location"] or "").strip()))
        y = r["yhat"]
        per[key].append(0.0 if y is None or math.isnan(y) else max(y, 0.0))
    out = {}
    for k, v in per.items():
        r = float(np.rint(math.fsum(v)))
        out[k] = 0.0 if r == 0 else max(MOQ, r)
    return out


def years_back(d, k):
    try:
        return d.replace(year=d.year - k)
    except ValueError:
        return d.replace(year=d.year - k, day=28)


def months_back_plus_day(d, months):
    y, m = divmod(d.year * 12 + d.month - 1 - months, 12)
    m += 1
    last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(1)).day
    return dt.date(y, m, min(d.day, last)) + dt.timedelta(1)


def features(lines):
    anchor = max(l[0] for l in lines)
    annual, seasonal_units = defaultdict(list), defaultdict(lambda: defaultdict(list))
    spans = {}
    for k in (1, 2, 3):
        end = years_back(anchor, k)
        start = max(months_back_plus_day(end, 3), dt.date(end.year, 1, 1))
        inside = [l for l in lines if start <= l[0] <= end]
        if inside:
            spans[k] = (max(l[0] for l in inside) - min(l[0] for l in inside)).days + 1
            for l in inside:
                seasonal_units[(l[1], l[2])][k].append(l[3])
    for l in lines:
        if anchor - dt.timedelta(365) < l[0] <= anchor:
            annual[(l[1], l[2])].append(l[3])
    feats = {}
    for key in {(l[1], l[2]) for l in lines}:
        a = math.fsum(annual.get(key, []))
        rates = [math.fsum(u) / max(1.0, spans[k] / 30.4375) for k, u in sorted(seasonal_units[key].items())]
        feats[key] = (a, a, sum(rates) / len(rates) if rates else 0.0)
    return feats


def category(annual, recent, annualized, seasonal):
    if annual + recent <= 0:
        return "New-Product"
    if annual <= 10 and annualized <= 10:
        return "Non-Moving"
    if annual > 0 and annualized / annual > 1.5:
        return "Trending"
    if annual > 0 and seasonal / (annual / 12) > 2.0:
        return "Seasonal"
    for bound, label in ((1001, "Ultra-Fast-Moving"), (501, "Fast-Moving"), (101, "Medium-Demand")):
        if annualized >= bound:
            return label
    return "Slow-Moving" if annualized > 10 else "New-Product"


def hub_order_by_hand(root):
    vouchers = pq.read_table(f"{root}/vouchers.parquet").to_pylist()
    exports = pq.read_table(f"{root}/stock_exports.parquet").to_pylist()
    forecasts = pq.read_table(f"{root}/planner_forecasts.parquet").to_pylist()
    lines, stock, fc = lines_of(vouchers), stock_of(exports), forecasts_of(forecasts)
    feats = features(lines)
    plan = {}
    for key, current in stock.items():
        annual, recent, seasonal = feats.get(key, (0.0, 0.0, 0.0))
        annualized = recent * 365 / 365
        cat = category(annual, recent, annualized, seasonal)
        ltd = fc.get(key, 0.0)
        avg_daily = max(0.0, annualized / 365)
        safety = 0.0 if cat == "Non-Moving" else max(0.0, avg_daily * 7 * MULTIPLIERS[cat])
        rop = ltd + safety
        plan[key] = (cat, rnd(current, 2), rnd(rop, 2), rnd(max(0.0, rop - current), 2))
    totals = defaultdict(Decimal)
    for (product, _), (_, _, _, ideal) in plan.items():
        totals[product] += Decimal(repr(ideal))
    order = {}
    for (product, loc), (cat, position, _, _) in plan.items():
        if loc != HUB:
            continue
        total = totals[product]
        gap = total - Decimal(repr(position))
        qty = 0 if cat == "Non-Moving" or total <= 0 or gap <= 0 else math.ceil(max(gap, Decimal(30)))
        if qty > 0:
            order[product] = (cat, float(total), qty)
    return order, plan


def test_hub_order_equals_hand_computation(spark, data_dir):
    for sf in ("sf0.001", "sf0.01", "odd"):
        root = f"{data_dir}/{sf}"
        expected, plan = hub_order_by_hand(root)
        got = {r.product: (r.category, r.total_system_ideal_requirement, r.reorder_qty) for r in jobs.run_hub_order(spark, root).collect()}
        assert got == expected, sf
        spark_plan = {(r.product, r.location): (r.category, r.inventory_position, r.reorder_point, r.ideal_order_qty)
                      for r in jobs.run_location_plan(spark, root).collect()}
        assert spark_plan == plan, sf
        assert len(expected) > 0
