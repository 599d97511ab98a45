"""The posting feed as a stream: exactly-once delivery of each posting, and
business-date totals kept current as late postings arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.plans.postings import BANK_ZONE, daily_totals
from daybook.sources.schemas import LOAN_POSTINGS
from daybook.sources.store import write_partitioned
from daybook.streaming.common import read_landing, start_with_large_state


def deliver_once(feed: DataFrame) -> DataFrame:
    """Drop copies of a posting id from a stream, however late they come; every delivered id stays in state."""
    return feed.dropDuplicates(["posting_id"])


def posting_dedup_stream(
    spark: SparkSession,
    landing_path: str,
    sink_path: str,
    checkpoint_path: str,
    trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Deliver each posting id once to a Parquet table, however late a copy arrives.

    De-duplication state holds every delivered posting id (a copy may come at
    any time, so no watermark can expire it), in RocksDB. The Parquet file sink commits each micro-batch through its
    metadata log, so output is exactly once across restarts.
    """
    feed = read_landing(spark, landing_path, LOAN_POSTINGS, max_files_per_trigger)
    writer = (
        deliver_once(feed)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
    )
    return start_with_large_state(spark, writer, trigger)


def read_delivered(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.schema(LOAN_POSTINGS).parquet(sink_path)


def posting_totals_stream(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    checkpoint_path: str,
    zone: str = BANK_ZONE,
    trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per business date and type posting counts and amounts current.

    Copies are dropped by posting id, then a streaming aggregation keeps the
    running totals in state. Each micro-batch emits the groups it changed (update
    mode), including earlier dates touched by late postings, and replaces
    exactly those (date, type) partitions of the store. Replaying a batch
    writes the same totals again, so the store stays right across restarts.
    """
    feed = read_landing(spark, landing_path, LOAN_POSTINGS, max_files_per_trigger)
    totals = daily_totals(deliver_once(feed), zone)

    def replace_groups(changed: DataFrame, _batch_id: int) -> None:
        # An empty type would be read back as NULL from a partition name, so the name holds its code in hex.
        keyed = changed.withColumn("type_key", F.concat(F.lit("t"), F.hex("txn_type")))
        write_partitioned(keyed, store_path, ["business_date", "type_key"], mode="overwrite", dynamic=True)

    writer = totals.writeStream.outputMode("update").foreachBatch(replace_groups).option("checkpointLocation", checkpoint_path)
    return start_with_large_state(spark, writer, trigger)


def read_totals(spark: SparkSession, store_path: str) -> DataFrame:
    return (
        spark.read.schema("txn_type string, postings bigint, amount double, business_date date, type_key string")
        .option("basePath", store_path)
        .parquet(store_path)
        .select("business_date", "txn_type", "postings", F.col("amount").cast("double"))
    )
