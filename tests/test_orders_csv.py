"""The order file: one CSV with a header, two-decimal numbers, always replaced."""

from __future__ import annotations

import glob
import os
import tempfile

from replenish.plans.orders import read_orders_csv, write_orders_csv


def test_empty_order_replaces_previous_file(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "orders")
    order = spark.createDataFrame(
        [("B, ROSE", "Seasonal", 2.675, 31), ("A OUD", "Fast-Moving", 10.0, 72)],
        "product string, category string, total_system_ideal_requirement double, reorder_qty bigint",
    )
    write_orders_csv(order, path)
    files = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read().splitlines()
    assert text[0] == "product,category,total_system_ideal_requirement,reorder_qty"
    assert text[1] == "A OUD,Fast-Moving,10.00,72"
    assert text[2] == '"B, ROSE",Seasonal,2.68,31'  # pandas and NumPy round 2.675 up here
    back = read_orders_csv(spark, path, ["product", "category", "total_system_ideal_requirement", "reorder_qty"]).collect()
    assert [(r.position, r.product) for r in back] == [(1, "A OUD"), (2, "B, ROSE")]

    write_orders_csv(order.limit(0), path)
    files = glob.glob(os.path.join(path, "part-*.csv"))
    lines = [ln for f in files for ln in open(f, encoding="utf-8").read().splitlines()]
    assert lines == ["product,category,total_system_ideal_requirement,reorder_qty"]


def test_read_back_numbers_lines_across_many_splits(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "orders")
    rows = [(f"P{i:05d}", ("Seasonal", "Fast-Moving", "Slow-Moving")[i % 3], i / 7.0, i) for i in range(3000)]
    order = spark.createDataFrame(rows, "product string, category string, total_system_ideal_requirement double, reorder_qty bigint")
    write_orders_csv(order, path)
    (file,) = glob.glob(os.path.join(path, "part-*.csv"))
    products = [ln.split(",")[0] for ln in open(file, encoding="utf-8").read().splitlines()[1:]]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        back = read_orders_csv(spark, path, ["product", "category", "total_system_ideal_requirement", "reorder_qty"])
        assert back.rdd.getNumPartitions() > 1 or spark.read.csv(path).rdd.getNumPartitions() > 1
        got = sorted((r.position, r.product) for r in back.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == list(enumerate(products, start=1))
