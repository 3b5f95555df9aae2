"""The corpus tables: ``documents``, ``pages``, ``labels`` and ``benchmark``, one Parquet dataset each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replenish.sources.tables import table_path


def corpus_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Reads ``<root>/<name>.parquet``, only the given columns if there are any."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
