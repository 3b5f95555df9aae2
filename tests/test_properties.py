"""Properties of the hub order on random small networks (all made up for the
test): orders are at least the MOQ, more hub stock never raises an order, and
the result does not depend on how the inputs are partitioned."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from replenish.operators import planning

PRODUCTS = ["OUD", "MUSK", "ROSE", "AMBER"]
LOCATIONS = ["Main Location", "Branch A", "Branch B"]
ANCHOR = dt.date(2025, 6, 30)

line = st.tuples(
    st.integers(0, 1200).map(lambda d: ANCHOR - dt.timedelta(d)),
    st.sampled_from(PRODUCTS),
    st.sampled_from(LOCATIONS),
    st.sampled_from([0.5, 1.0, 2.0, 3.0, 12.0, 40.0, 250.0]),
)
stocked = st.dictionaries(
    st.tuples(st.sampled_from(PRODUCTS), st.sampled_from(LOCATIONS)),
    st.tuples(st.sampled_from([0.0, 1.5, 10.0, 55.0, 400.0]), st.sampled_from([0.0, 30.0, 45.0, 120.0, 700.0])),
    min_size=1,
)


def frames(spark, lines, stock):
    sales = spark.createDataFrame(
        [(d, p, loc, q, "f") for d, p, loc, q in lines] or [],
        "sale_date date, product string, location string, quantity double, source_file string",
    )
    st_df = spark.createDataFrame([(p, loc, s) for (p, loc), (s, _) in stock.items()], "product string, location string, current_stock double")
    fc = spark.createDataFrame([(p, loc, f) for (p, loc), (_, f) in stock.items()], "product string, location string, forecast_qty double")
    return sales, st_df, fc


def orders(sales, stock, fc, net_once=False):
    plan = planning.location_plan(sales, stock, fc)
    return {r.product: r.reorder_qty for r in planning.hub_order(plan, net_once=net_once).collect()}


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(lines=st.lists(line, max_size=40), stock=stocked, extra=st.sampled_from([1.0, 25.0, 500.0]))
def test_orders_are_moq_or_more_and_hub_stock_never_raises_them(spark, lines, stock, extra):
    sales, st_df, fc = frames(spark, lines, stock)
    base = orders(sales, st_df, fc)
    assert all(q >= 30 for q in base.values())
    more = st_df.withColumn(
        "current_stock",
        F.when(F.col("location") == "Main Location", F.col("current_stock") + extra).otherwise(F.col("current_stock")),
    )
    after = orders(sales, more, fc)
    for p, q in after.items():
        # Hub stock nets a need down; the MOQ floor is the only way an order stays put.
        assert q <= base.get(p, 0) or q == 30
    assert set(after) <= set(base)


@SETTINGS
@given(lines=st.lists(line, min_size=1, max_size=40), stock=stocked, parts=st.integers(1, 7))
def test_result_does_not_depend_on_partitioning(spark, lines, stock, parts):
    sales, st_df, fc = frames(spark, lines, stock)
    one = orders(sales.coalesce(1), st_df.coalesce(1), fc.coalesce(1))
    many = orders(sales.repartition(parts), st_df.repartition(parts), fc.repartition(parts))
    assert one == many
    assert orders(sales, st_df, fc, net_once=True) == orders(sales.repartition(parts), st_df, fc, net_once=True)
