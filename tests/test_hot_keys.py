"""Results stay whole and right when one loan holds a third of all rows
(re-loaded copies and conflicting versions), built here on top of real rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.plans.portfolio import branch_rollforward
from daybook.plans.snapshots import duplicate_snapshot_report, snapshot_dedup_latest_load
from daybook.sources.tables import read_table
from tests.compare import canon


@pytest.fixture(scope="module")
def hot_snapshots(spark, sf001):
    base = read_table(spark, sf001, "loan_snapshots")
    n = base.count()
    hot_row = base.where(F.col("mis_date_d") == dt.date(2021, 8, 31)).limit(1)
    # Made-up re-loads: the same row copied, plus versions with later load times.
    copies = spark.range(n // 4).select(F.lit(1).alias("k")).join(hot_row.withColumn("k", F.lit(1)), "k").drop("k")
    versions = spark.range(n // 12).withColumn("k", F.lit(1)).join(hot_row.withColumn("k", F.lit(1)), "k").withColumn(
        "etl_ts", F.col("etl_ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (F.col("id") % 50 + 1).cast("decimal(18,6)"))
    ).drop("id", "k")
    return base.unionByName(copies).unionByName(versions).repartition(6)


def test_latest_load_with_a_hot_loan(spark, hot_snapshots):
    got = snapshot_dedup_latest_load(hot_snapshots)
    keys = got.groupBy("loan_id", "mis_date_d").count()
    assert keys.where(F.col("count") > 1).count() == 0
    assert keys.count() == hot_snapshots.select("loan_id", "mis_date_d").distinct().count()
    top = hot_snapshots.groupBy("loan_id", "mis_date_d").agg(F.max("etl_ts").alias("etl_ts"))
    assert canon(got.select("loan_id", "mis_date_d", "etl_ts").collect()) == canon(top.collect())


def test_duplicate_report_with_a_hot_loan(spark, hot_snapshots):
    report = {r["mis_date_d"]: r for r in duplicate_snapshot_report(hot_snapshots).collect()}
    day = report[dt.date(2021, 8, 31)]
    rows = hot_snapshots.where(F.col("mis_date_d") == dt.date(2021, 8, 31))
    assert day["rows"] == rows.count()
    assert day["exact_copies"] == rows.count() - rows.distinct().count()


def test_rollforward_with_a_hot_loan_adds_up(spark, hot_snapshots):
    for r in branch_rollforward(hot_snapshots).collect():
        assert abs(r["opening"] + r["new_balance"] - r["left_balance"] + r["continuing_change"] - r["closing"]) < 1e-3
