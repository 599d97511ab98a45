"""Shared pieces of the streaming jobs: source readers and trigger settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def read_landing(spark: SparkSession, landing_path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of a landing folder (and its subfolders) as a stream with a declared schema.

    Files are taken in modification-time order; each file is read once, as
    recorded in the query's checkpoint.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_path)


def with_trigger(writer: DataStreamWriter, trigger: str = "available_now", interval: str = "1 minute") -> DataStreamWriter:
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    if trigger == "continuous":
        return writer.trigger(processingTime=interval)
    raise ValueError(f"unknown trigger {trigger!r}; use 'available_now' or 'continuous'")


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Parts the state is split into at least, so that it can spread when a cluster starts small and grows.
LEAST_STATE_PARTS = 8


def start_with_large_state(spark: SparkSession, writer: DataStreamWriter, trigger: str = "available_now") -> StreamingQuery:
    """Start a stream whose state grows with the feed: it is kept in RocksDB, not on the JVM heap, unless the session names another store.

    Every micro-batch opens and commits each part of the state, however few
    rows it has. A new stream therefore splits its state by the cluster's cores,
    not by the session's shuffle partitions, which suit large batch jobs; fewer
    shuffle partitions are kept. A restarted stream keeps the parts it has.
    """
    if spark.conf.get(STATE_STORE).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    parts = min(int(partitions), max(LEAST_STATE_PARTS, spark.sparkContext.defaultParallelism))
    # The stream takes a copy of the settings when it starts.
    spark.conf.set(SHUFFLE_PARTITIONS, parts)
    try:
        return with_trigger(writer, trigger).start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, partitions)
