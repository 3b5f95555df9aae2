"""Global positions computed without a single-task window equal a plain sort."""

from __future__ import annotations

import random

from replenish.operators.reports import global_position


def test_global_position_matches_sorted_order(spark):
    rng = random.Random(11)
    # Made-up keys with many repeats in the leading columns and a few odd texts.
    rows = [(f"L{rng.randint(0, 12)}", rng.choice(["Fast", "Slow", "", "Ünï"]), f"P{i:05d}", float(i)) for i in range(5000)]
    df = spark.createDataFrame(rows, "location string, category string, product string, q double").repartition(7)
    got = {(r.location, r.category, r.product): r.position for r in global_position(df, ["location", "category", "product"]).collect()}
    expected = sorted(rows, key=lambda r: (r[0].encode("utf-8"), r[1].encode("utf-8"), r[2]))
    assert len(got) == len(rows)
    assert all(got[(r[0], r[1], r[2])] == i + 1 for i, r in enumerate(expected))


def test_global_position_of_empty_frame(spark):
    df = spark.createDataFrame([], "location string, category string, product string")
    assert global_position(df, ["location", "category", "product"]).count() == 0
