"""Time-based jobs give the same rows whatever the session time zone, and the
small filters and casts behave as documented."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from daybook.operators.columns import cast_cols
from daybook.operators.filters import RunWindow, date_key_filter, run_window_filter, snapshot_filter
from daybook.plans.postings import business_dates, posting_daily_totals, posting_increment
from daybook.plans.snapshots import late_load_report
from daybook.sources.tables import read_table
from tests.compare import canon


@pytest.fixture
def in_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")

    def switch(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)

    yield switch
    spark.conf.set("spark.sql.session.timeZone", old)


def test_time_jobs_ignore_the_session_zone(spark, sf01, in_zone):
    snaps = read_table(spark, sf01, "loan_snapshots")
    feed = read_table(spark, sf01, "loan_postings")
    window = RunWindow("daily", None, None, None, dt.datetime(2021, 8, 1, 6), dt.datetime(2021, 8, 3, 18))

    def results():
        return [
            canon(late_load_report(snaps).collect()),
            canon(posting_daily_totals(feed).collect()),
            canon(business_dates(feed).select("posting_id", "business_date").collect()),
            canon(posting_increment(feed).select("posting_id").collect()),
            canon(run_window_filter(snaps, window).select("loan_id", "etl_ts").collect()),
        ]

    in_zone("UTC")
    utc = results()
    in_zone("America/Los_Angeles")
    assert results() == utc
    in_zone("Asia/Kolkata")
    assert results() == utc


def test_cast_cols_strict_and_lenient(spark):
    df = spark.createDataFrame([("1.5", "2"), ("x", None)], "a string, b string")
    assert [tuple(r) for r in cast_cols(df, ["a", "b"], "double", strict=False).collect()] == [(1.5, 2.0), (None, None)]
    with pytest.raises(PySparkException):
        cast_cols(df, ["a"], "double").collect()


def test_date_key_and_snapshot_filters(spark):
    df = spark.createDataFrame(
        [(20210630, dt.date(2021, 7, 31), 1000), (20210701, dt.date(2021, 7, 31), 999), (20210702, dt.date(2021, 7, 30), None)],
        "mis_date int, mis_date_d date, sector_id int",
    )
    assert [r[0] for r in date_key_filter(df, "mis_date", dt.date(2021, 7, 1)).collect()] == [20210701, 20210702]
    assert [r[0] for r in date_key_filter(df, "mis_date", "20210702").collect()] == [20210702]
    assert [r[2] for r in snapshot_filter(df, "2021-07-31").collect()] == [1000]
    assert snapshot_filter(df, "2021-07-30").count() == 0
    assert df.where(F.col("sector_id").isNull()).count() == 1
