"""The latest version of every collateral document, kept current from the document feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.sources.schemas import COLLATERAL_DOCS
from daybook.sources.store import upsert_latest
from daybook.streaming.common import read_landing, with_trigger



def latest_first() -> list:
    return [F.col("captured_at").desc()]


def collateral_latest_stream(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    checkpoint_path: str,
    buckets: int = 64,
    trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of document versions into a latest-per-document table.

    A version replaces the stored one only when it was captured later, so a
    late older version is ignored, and replaying a batch changes nothing. The
    table is bucketed by document id; a batch rewrites only the buckets it
    touches.
    """
    feed = read_landing(spark, landing_path, COLLATERAL_DOCS, max_files_per_trigger)

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        upsert_latest(batch.sparkSession, store_path, batch, "doc_id", latest_first(), buckets)

    writer = feed.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, trigger).start()


def read_latest(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(COLLATERAL_DOCS).parquet(store_path).select(*COLLATERAL_DOCS.fieldNames())

