"""A Spark session configured for the planning jobs.

Adaptive execution re-plans joins and aggregates from runtime sizes, splits
skewed partitions (one product can carry a large share of all sales) and
merges small ones; the UI stays off for batch runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Adaptive coalescing aims at one partition per core, but never below this
    # size. Spark's floor of 1 MB merges a small shuffle into a single task, however
    # much work its rows are (fitting a model takes far longer than reading its
    # series). Shuffles of more than cores x 1 MB are unaffected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "replenish", conf: dict[str, str] | None = None) -> SparkSession:
    """Returns a session with :data:`DEFAULT_CONF`, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
