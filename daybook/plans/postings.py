"""Posting feed: redelivered copies, business-date totals and arrival windows.

The feed's instants (``event_ts``, ``ingest_ts``) are ``TIMESTAMP`` values;
business dates are taken in the bank's zone, independent of the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import INTEGER_TEXT_PATTERN, business_date, epoch_seconds_to_local
from daybook.operators.filters import time_range
from daybook.sources.tables import read_table

BANK_ZONE = "Asia/Saigon"


def posting_dedup(postings: DataFrame) -> DataFrame:
    """One row per posting id (copies are identical); a hash aggregation with map-side combine."""
    return postings.distinct()


def posting_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posting_dedup(read_table(spark, tables_dir, "loan_postings"))


POSTING_DEDUP_SQL = "SELECT DISTINCT * FROM loan_postings"


def with_business_date(postings: DataFrame, zone: str = BANK_ZONE) -> DataFrame:
    return postings.withColumn("business_date", business_date("event_ts", zone))


def business_dates(postings: DataFrame, zone: str = BANK_ZONE) -> DataFrame:
    """Business date and the day before of every posting row."""
    bd = business_date("event_ts", zone)
    return postings.select("posting_id", "event_ts", bd.alias("business_date"), F.date_sub(bd, 1).alias("prev_business_date"))


def business_date_job(spark: SparkSession, tables_dir: str, zone: str = BANK_ZONE) -> DataFrame:
    return business_dates(read_table(spark, tables_dir, "loan_postings"), zone)


BUSINESS_DATE_SQL = """
SELECT posting_id, event_ts, CAST(timezone('Asia/Saigon', event_ts) AS DATE) AS business_date,
       CAST(timezone('Asia/Saigon', event_ts) AS DATE) - 1 AS prev_business_date FROM loan_postings
"""


def posted_local_times(postings: DataFrame, zone: str = BANK_ZONE) -> DataFrame:
    """Epoch-second text of each posting as wall-clock time in ``zone``."""
    return postings.select("posting_id", "posted_epoch", epoch_seconds_to_local("posted_epoch", zone).alias("posted_local"))


def epoch_to_timestamp_job(spark: SparkSession, tables_dir: str, zone: str = BANK_ZONE) -> DataFrame:
    return posted_local_times(read_table(spark, tables_dir, "loan_postings"), zone)


EPOCH_TO_TIMESTAMP_SQL = """
SELECT posting_id, posted_epoch,
       CASE WHEN regexp_full_match(trim(posted_epoch), '[+-]?[0-9]{1,18}')
             AND TRY_CAST(trim(posted_epoch) AS BIGINT) BETWEEN -62135596800 AND 253402300799 - 7 * 3600
            THEN CAST(timezone('Asia/Saigon', to_timestamp(TRY_CAST(trim(posted_epoch) AS BIGINT))) AS TIMESTAMP) END AS posted_local
FROM loan_postings
"""


def daily_totals(postings: DataFrame, zone: str = BANK_ZONE) -> DataFrame:
    """Postings and amount per business date and type (input already one row per posting)."""
    return with_business_date(postings, zone).groupBy("business_date", "txn_type").agg(
        F.count(F.lit(1)).alias("postings"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount")
    )


def posting_daily_totals(postings: DataFrame, zone: str = BANK_ZONE) -> DataFrame:
    """Number and amount of postings per business date and type, each posting counted once.

    Copies of a posting are identical, so grouping by (posting, date, type)
    with ``max(amount)`` keeps one amount per posting; both aggregation levels
    are hash aggregations with fixed-width buffers, combined map-side.
    """
    per_posting = (
        with_business_date(postings, zone)
        .groupBy("posting_id", "business_date", "txn_type")
        .agg(F.max("amount").alias("amount"))
    )
    return per_posting.groupBy("business_date", "txn_type").agg(
        F.count(F.lit(1)).alias("postings"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount")
    )


def posting_daily_totals_job(spark: SparkSession, tables_dir: str, zone: str = BANK_ZONE) -> DataFrame:
    return posting_daily_totals(read_table(spark, tables_dir, "loan_postings"), zone)


POSTING_DAILY_TOTALS_SQL = """
SELECT CAST(timezone('Asia/Saigon', event_ts) AS DATE) AS business_date, txn_type, count(*) AS postings,
       COALESCE(sum(amount), 0) AS amount
FROM (SELECT DISTINCT * FROM loan_postings) GROUP BY 1, 2
"""

WINDOW_START = dt.datetime(2021, 8, 1, tzinfo=dt.timezone.utc)
WINDOW_END = dt.datetime(2021, 8, 2, tzinfo=dt.timezone.utc)


def posting_increment(postings: DataFrame, start_time: dt.datetime = WINDOW_START, end_time: dt.datetime = WINDOW_END) -> DataFrame:
    """Postings that arrived in ``[start_time, end_time)``, whatever their event time."""
    return postings.where(time_range("ingest_ts", start_time, end_time, wall_clock=False))


def posting_increment_job(spark: SparkSession, tables_dir: str, start_time: dt.datetime = WINDOW_START, end_time: dt.datetime = WINDOW_END) -> DataFrame:
    return posting_increment(read_table(spark, tables_dir, "loan_postings"), start_time, end_time)


POSTING_INCREMENT_SQL = """
SELECT * FROM loan_postings
WHERE ingest_ts >= TIMESTAMPTZ '2021-08-01 00:00:00+00' AND ingest_ts < TIMESTAMPTZ '2021-08-02 00:00:00+00'
"""


def posting_quality_check(postings: DataFrame, zone: str = BANK_ZONE, late_after_hours: int = 24) -> DataFrame:
    """Per business date of the event: counts of postings failing basic feed checks.

    ``rows`` counts delivered rows and ``postings`` distinct posting ids;
    ``redelivered`` is their difference. The other counts are over distinct
    postings (copies are identical): ``late`` arrived more than
    ``late_after_hours`` after the event, ``null_amount`` and
    ``null_channel`` lack those fields, ``bad_epoch`` has epoch text that is
    not whole seconds (NULL, ``NaN``, decimals), and ``epoch_mismatch`` has
    readable epoch seconds that differ from the event time (such as values in
    milliseconds).

    Flags are computed per row as integers, so both aggregation levels are
    hash aggregations with fixed-width buffers, combined map-side.
    """
    text = F.trim("posted_epoch")
    secs = F.when(text.rlike(INTEGER_TEXT_PATTERN), text.try_cast("bigint"))
    flags = with_business_date(postings, zone).select(
        "posting_id",
        "business_date",
        (F.unix_micros("ingest_ts") - F.unix_micros("event_ts") > F.lit(late_after_hours * 3_600_000_000)).cast("int").alias("late"),
        F.col("amount").isNull().cast("int").alias("null_amount"),
        F.col("channel").isNull().cast("int").alias("null_channel"),
        secs.isNull().cast("int").alias("bad_epoch"),
        F.coalesce(secs != F.unix_seconds("event_ts"), F.lit(False)).cast("int").alias("epoch_mismatch"),
    )
    checks = ["late", "null_amount", "null_channel", "bad_epoch", "epoch_mismatch"]
    per_posting = flags.groupBy("business_date", "posting_id").agg(F.count(F.lit(1)).alias("_rows"), *[F.max(c).alias(c) for c in checks])
    return per_posting.groupBy("business_date").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("postings"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("bigint").alias("redelivered"),
        *[F.sum(c).cast("bigint").alias(c) for c in checks],
    )


def posting_quality_check_job(spark: SparkSession, tables_dir: str, zone: str = BANK_ZONE) -> DataFrame:
    return posting_quality_check(read_table(spark, tables_dir, "loan_postings"), zone)


POSTING_QUALITY_CHECK_SQL = """
WITH r AS (
  SELECT posting_id, CAST(timezone('Asia/Saigon', event_ts) AS DATE) AS business_date,
         CAST(epoch_us(ingest_ts) - epoch_us(event_ts) > 24 * 3600000000 AS INT) AS late,
         CAST(amount IS NULL AS INT) AS null_amount, CAST(channel IS NULL AS INT) AS null_channel,
         CASE WHEN regexp_full_match(trim(posted_epoch), '[+-]?[0-9]{1,18}') THEN CAST(trim(posted_epoch) AS BIGINT) END AS secs,
         epoch(event_ts) AS event_secs
  FROM loan_postings),
p AS (
  SELECT business_date, posting_id, count(*) AS n, max(late) AS late, max(null_amount) AS null_amount, max(null_channel) AS null_channel,
         max(CAST(secs IS NULL AS INT)) AS bad_epoch, max(CAST(COALESCE(secs <> CAST(floor(event_secs) AS BIGINT), FALSE) AS INT)) AS epoch_mismatch
  FROM r GROUP BY 1, 2)
SELECT business_date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS postings, CAST(sum(n) - count(*) AS BIGINT) AS redelivered,
       CAST(sum(late) AS BIGINT) AS late, CAST(sum(null_amount) AS BIGINT) AS null_amount, CAST(sum(null_channel) AS BIGINT) AS null_channel,
       CAST(sum(bad_epoch) AS BIGINT) AS bad_epoch, CAST(sum(epoch_mismatch) AS BIGINT) AS epoch_mismatch
FROM p GROUP BY 1
"""
