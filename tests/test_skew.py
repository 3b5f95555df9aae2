"""A product that carries a third of all sales lines.

The test tables are copied with the vouchers of one product replicated into
extra export files (new voucher ids, new file names), so that this product holds
at least a third of all lines. The planning chain must give exactly the rows its
DuckDB statement gives over the same copy, and the per-key features must be
combined map-side (partial aggregates before the shuffle), so a hot key never
has its lines gathered in one place.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import duckdb
import pytest

from replenish.operators.features import trailing_seasonal
from replenish.operators.ingest import ingest_lines
from replenish.plans import duckdb_sql as sql
from replenish.plans import jobs
from replenish.sources import tables
from tests.conftest import duckdb_over
from tests.helpers import same_rows


@pytest.fixture(scope="module")
def skewed_root(data_dir) -> str:
    src = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("stock_exports", "planner_forecasts", "holidays", "sales_files"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    con = duckdb.connect()
    con.sql(f"CREATE VIEW v AS SELECT * FROM read_parquet('{os.path.join(src, 'vouchers.parquet')}')")
    # The most frequent raw item name is made hot.
    hot = con.sql(
        "SELECT e.stock_item_name FROM (SELECT unnest(entries) AS e FROM v) "
        "GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    ).fetchall()[0][0]
    lines, hot_lines = con.sql(
        "SELECT sum(len(entries)), sum(len(list_filter(entries, lambda x: x.stock_item_name = $h))) FROM v", params={"h": hot}
    ).fetchall()[0]
    # Copies keep only the hot entries: hot * (1 + c) >= (lines + c * hot) / 3.
    copies = max(1, -(-(lines - 3 * hot_lines) // (2 * hot_lines)))
    con.sql(
        f"""COPY (
          SELECT * FROM v
          UNION ALL
          SELECT voucher_id + c * 100000000000 AS voucher_id, 'hot_' || c || '_' || source_file AS source_file,
                 voucher_type, voucher_number, voucher_date, party_name, cost_centre,
                 list_filter(entries, lambda x: x.stock_item_name = $h) AS entries, exported_at
          FROM v, range(1, {copies + 1}) AS r(c)
          WHERE len(list_filter(entries, lambda x: x.stock_item_name = $h)) > 0
        ) TO '{os.path.join(root, "vouchers.parquet")}' (FORMAT PARQUET)""",
        params={"h": hot},
    )
    return root


def test_copy_is_skewed(spark, skewed_root):
    lines = ingest_lines(tables.vouchers(spark, skewed_root))
    total = lines.count()
    top = lines.groupBy("product").count().orderBy("count", ascending=False).first()["count"]
    assert top >= total / 3


@pytest.mark.parametrize("name", ["classify_demand", "location_plan", "hub_order", "forecast_totals"])
def test_hot_product_gives_the_statement_rows(spark, skewed_root, name):
    job = getattr(jobs, f"run_{name}")
    statement = sql.ALL_SQL[name]
    got = [tuple(r) for r in job(spark, skewed_root).collect()]
    expected = duckdb_over(skewed_root).sql(statement).fetchall()
    ok, detail = same_rows(got, [tuple(r) for r in expected])
    assert ok, detail


def test_features_are_combined_map_side(spark, skewed_root):
    lines = ingest_lines(tables.vouchers(spark, skewed_root))
    plan = trailing_seasonal(lines)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "partial_count" in plan
