"""Session settings the jobs are designed for.

The jobs leave physical choices to Catalyst and adaptive execution; these
settings make that work at scale. ``build_session`` applies each one only when
the cluster's own configuration does not already set it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings the jobs rely on, with the reason for each.
RECOMMENDED_CONF: dict[str, str] = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed
    # ones (a branch or loan holding a large share of rows), switch joins to
    # broadcast when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Dimension tables are broadcast only under this size; larger ones use a
    # sort-merge join.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Scan splits sized to keep tasks in memory with room for decoding.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming de-duplication keeps every delivered id: keep that state in
    # RocksDB rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "daybook", master: str | None = None, extra: Mapping[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` filled in where the cluster has not set a value."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    explicit = dict(extra or {})
    for key, value in RECOMMENDED_CONF.items():
        if key not in explicit and spark.sparkContext.getConf().get(key) is None:
            spark.conf.set(key, value)
    for key, value in explicit.items():
        spark.conf.set(key, value)
    return spark
