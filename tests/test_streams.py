"""Streaming jobs over landing folders, each run twice with the same checkpoint
(a stop and restart) and compared with the batch result."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from daybook.plans.postings import posting_daily_totals, posting_dedup
from daybook.sources.schemas import LOAN_SNAPSHOTS
from daybook.sources.tables import read_table
from daybook.streaming import snapshots
from daybook.streaming.collateral import collateral_latest_stream, read_latest
from daybook.streaming.postings import posting_dedup_stream, posting_totals_stream, read_delivered, read_totals
from daybook.streaming.snapshots import read_ingested, snapshot_file_stream
from tests.compare import canon


def land_in_two_parts(df, order_col, landing, cut):
    """Write the rows before ``cut`` and from ``cut`` on as separate landing files; returns a function per part."""
    early = df.where(F.col(order_col) < F.lit(cut))
    late = df.where(F.col(order_col) >= F.lit(cut))
    return (
        lambda: early.coalesce(1).write.parquet(os.path.join(landing, "part-1")),
        lambda: late.coalesce(2).write.parquet(os.path.join(landing, "part-2")),
    )


def test_posting_streams_survive_a_restart(spark, sf01, tmp_path):
    feed = read_table(spark, sf01, "loan_postings")
    landing = str(tmp_path / "landing")
    first, second = land_in_two_parts(feed, "ingest_ts", landing, "2021-07-20 00:00:00")
    first()
    posting_dedup_stream(spark, landing, str(tmp_path / "out"), str(tmp_path / "cp1")).awaitTermination()
    posting_totals_stream(spark, landing, str(tmp_path / "totals"), str(tmp_path / "cp2")).awaitTermination()
    second()
    posting_dedup_stream(spark, landing, str(tmp_path / "out"), str(tmp_path / "cp1"), max_files_per_trigger=1).awaitTermination()
    posting_totals_stream(spark, landing, str(tmp_path / "totals"), str(tmp_path / "cp2"), max_files_per_trigger=1).awaitTermination()
    assert canon(read_delivered(spark, str(tmp_path / "out")).collect()) == canon(posting_dedup(feed).collect())
    assert canon(read_totals(spark, str(tmp_path / "totals")).collect()) == canon(posting_daily_totals(feed).collect())


def test_snapshot_files_land_once_and_misfits_are_quarantined(spark, sf001, tmp_path):
    snaps = read_table(spark, sf001, "loan_snapshots")
    landing, store, quarantine, cp = (str(tmp_path / x) for x in ("landing", "store", "quarantine", "cp"))
    first, second = land_in_two_parts(snaps, "mis_date_d", landing, "2021-06-01")
    first()
    # A made-up misfit file: loan_id stored as text.
    snaps.limit(3).withColumn("loan_id", F.col("loan_id").cast("string")).coalesce(1).write.parquet(os.path.join(landing, "misfit"))
    snapshot_file_stream(spark, landing, store, quarantine, cp).awaitTermination()
    second()
    snapshot_file_stream(spark, landing, store, quarantine, cp, max_files_per_trigger=1).awaitTermination()
    snapshot_file_stream(spark, landing, store, quarantine, cp).awaitTermination()
    assert canon(read_ingested(spark, store).collect()) == canon(snaps.collect())
    assert spark.read.parquet(quarantine + "/*/*/rows").count() == 3


def test_collateral_latest_ignores_late_older_versions(spark, sf01, tmp_path):
    docs = read_table(spark, sf01, "collateral_docs")
    landing = str(tmp_path / "landing")
    late_old = docs.where(F.col("captured_at") < F.lit("2020-06-01"))
    rest = docs.where(F.col("captured_at") >= F.lit("2020-06-01"))
    rest.coalesce(1).write.parquet(os.path.join(landing, "a"))
    collateral_latest_stream(spark, landing, str(tmp_path / "latest"), str(tmp_path / "cp"), buckets=4).awaitTermination()
    late_old.coalesce(1).write.parquet(os.path.join(landing, "b"))
    collateral_latest_stream(spark, landing, str(tmp_path / "latest"), str(tmp_path / "cp"), buckets=4).awaitTermination()
    got = read_latest(spark, str(tmp_path / "latest"))
    w = Window.partitionBy("doc_id")
    expected = docs.withColumn("_m", F.max("captured_at").over(w)).where(F.col("captured_at") == F.col("_m")).drop("_m").distinct()
    assert canon(got.collect()) == canon(expected.collect())


def test_ingested_store_compacts_to_one_level(spark, sf001, tmp_path):
    import glob

    from daybook.plans.snapshot_store import compact_store

    snaps = read_table(spark, sf001, "loan_snapshots")
    landing, store, quarantine, cp = (str(tmp_path / x) for x in ("landing", "store", "quarantine", "cp"))
    first, second = land_in_two_parts(snaps, "mis_date_d", landing, "2021-06-01")
    first()
    second()
    snapshot_file_stream(spark, landing, store, quarantine, cp, max_files_per_trigger=1).awaitTermination()
    compacted = compact_store(spark, store, str(tmp_path / "compact"), files_per_date=2)
    assert canon(compacted.collect()) == canon(snaps.collect())
    assert not glob.glob(str(tmp_path / "compact" / "*" / "ingest_batch=*"))


def test_first_deliveries_arrive_in_any_order(spark, sf01, tmp_path):
    feed = read_table(spark, sf01, "loan_postings").limit(1)
    landing = str(tmp_path / "landing")
    for k, arrival in enumerate(("2021-08-30", "2021-06-02", "2021-07-01")):
        posting = feed.withColumns({"posting_id": F.lit(k).cast("bigint"), "ingest_ts": F.lit(arrival).cast("timestamp")})
        posting.write.mode("append").parquet(landing)
        posting_dedup_stream(spark, landing, str(tmp_path / "out"), str(tmp_path / "cp")).awaitTermination()
    assert {r.posting_id for r in read_delivered(spark, str(tmp_path / "out")).collect()} == {0, 1, 2}


def test_files_with_damaged_data_do_not_stop_the_stream(spark, sf001, tmp_path):
    """Deliberately damaged files, made up for the test: a sound footer over broken pages."""
    snaps = read_table(spark, sf001, "loan_snapshots").toArrow()
    landing = tmp_path / "landing"
    landing.mkdir()
    names = [f"part{k}.parquet" for k in range(4)]
    parts = [snaps.slice(k * 500, 500) for k in range(4)]
    for name, part in zip(names, parts):
        pq.write_table(part, landing / name)
    content = bytearray((landing / names[1]).read_bytes())
    content[4:80] = b"\xff" * 76
    (landing / names[1]).write_bytes(content)
    store, quarantine, cp = (str(tmp_path / x) for x in ("store", "quarantine", "cp"))
    snapshot_file_stream(spark, str(landing), store, quarantine, cp).awaitTermination()
    pq.write_table(snaps.slice(2000, 500), landing / "later.parquet")
    snapshot_file_stream(spark, str(landing), store, quarantine, cp).awaitTermination()
    expected = spark.createDataFrame(pa.concat_tables([parts[0], parts[2], parts[3], snaps.slice(2000, 500)]), LOAN_SNAPSHOTS)
    assert canon(read_ingested(spark, store).collect()) == canon(expected.collect())
    reasons = spark.read.option("recursiveFileLookup", "true").json(quarantine + "/*/*/reason").collect()
    assert [(r.source.rsplit("/", 1)[-1], r.reason) for r in reasons] == [(names[1], "damaged data")]


def test_a_passing_read_error_quarantines_nothing(spark, sf001, tmp_path, monkeypatch):
    landing = str(tmp_path / "landing")
    read_table(spark, sf001, "loan_snapshots").limit(100).coalesce(1).write.parquet(landing)
    store, quarantine, cp = (str(tmp_path / x) for x in ("store", "quarantine", "cp"))

    def lost(*_args, **_options):
        raise OSError("connection reset")

    with monkeypatch.context() as broken:
        broken.setattr(snapshots, "write_partitioned", lost)
        with pytest.raises(Exception, match="connection reset"):
            snapshot_file_stream(spark, landing, store, quarantine, cp).awaitTermination()
    assert not os.path.exists(quarantine)
    snapshot_file_stream(spark, landing, store, quarantine, cp).awaitTermination()
    assert read_ingested(spark, store).count() == 100


def test_stream_state_is_split_by_cores_not_by_shuffle_partitions(spark, sf001, tmp_path):
    landing, cp = str(tmp_path / "landing"), str(tmp_path / "cp")
    feed = read_table(spark, sf001, "loan_postings")
    feed.coalesce(1).write.parquet(landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        posting_totals_stream(spark, landing, str(tmp_path / "totals"), cp).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [name for name in os.listdir(os.path.join(cp, "state", "0")) if name.isdigit()]
    assert 0 < len(parts) <= max(8, spark.sparkContext.defaultParallelism)
    assert canon(read_totals(spark, str(tmp_path / "totals")).collect()) == canon(posting_daily_totals(feed).collect())
