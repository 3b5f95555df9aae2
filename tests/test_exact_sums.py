"""Sums keep every digit that a double holds, however large or small the values."""

from __future__ import annotations

import pytest

from replenish.functions.numeric import exact_double_sum, exact_sum


@pytest.mark.parametrize(
    "values, expected",
    [
        ([2.0, 0.0000004], 2.0000004),
        ([0.1] * 10, 1.0),
        ([123456789012345678.0, 2.0], 123456789012345680.0),
        ([1e30, 0.5], 1e30),
        ([-3.25, None, 1.0], -2.25),
        ([None], None),
    ],
)
def test_quantities(spark, values, expected):
    rows = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    assert rows.agg(exact_sum("x")).first()[0] == expected


@pytest.mark.parametrize(
    "values, expected",
    [
        ([1e-4], 1e-4),
        ([1e-20], 1e-20),
        ([-1e-20], -1e-20),
        ([1e300, 1.0], 1e300),
        ([0.1, 0.2, -0.3], 2.0**-55),
        ([float("inf"), 1.0, float("nan")], float("inf")),
        ([float("nan"), None], None),
    ],
)
def test_any_doubles(spark, values, expected):
    rows = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    assert rows.agg(exact_double_sum("x")).first()[0] == expected
