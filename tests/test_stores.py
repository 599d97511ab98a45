"""Jobs that write stores: resumable backfill, rewrite window, keyed upserts,
collateral landing with quarantine, and the reports that ride along."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.plans.backfill import backfill_daily_clean, finished_days, read_store
from daybook.plans.collateral import collateral_ingest, read_documents, typed_collateral
from daybook.plans.customers import customer_refresh, merge_customer_captures
from daybook.plans.lending import loan_daily_clean_with_counts
from daybook.plans.runs import validate_run_requests
from daybook.plans.schedules import schedule_refresh
from daybook.plans.snapshot_store import land_snapshots, read_snapshot_store, rewrite_window
from daybook.plans.snapshots import snapshot_dedup_latest_load
from daybook.sources.tables import read_table, table_path
from tests.compare import canon


def multiset(df):
    return canon(df.collect())


def test_backfill_resumes_to_the_same_store(spark, sf001, tmp_path):
    snaps = read_table(spark, sf001, "loan_snapshots")
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    backfill_daily_clean(spark, snaps, whole, "2021-06-01", "2021-07-15", days_per_job=10)
    backfill_daily_clean(spark, snaps, parts, "2021-06-01", "2021-07-15", days_per_job=10, max_batches=2)
    assert finished_days(spark, parts).count() == 20
    report = backfill_daily_clean(spark, snaps, parts, "2021-06-01", "2021-07-15", days_per_job=10)
    assert report.count() == 45 and finished_days(spark, whole).count() == 45
    assert multiset(read_store(spark, whole)) == multiset(read_store(spark, parts))
    expected = snaps.where(F.col("mis_date_d").between(dt.date(2021, 6, 1), dt.date(2021, 7, 15)) & F.col("sector_id").between(1000, 1999))
    assert read_store(spark, whole).count() == expected.count()
    kept = {r["day"]: r["rows_kept"] for r in report.collect()}
    per_day = {r[0]: r[1] for r in expected.groupBy("mis_date_d").count().collect()}
    assert all(kept[d] == per_day.get(d, 0) for d in kept)


def test_backfill_of_a_reversed_range_does_nothing(spark, sf001, tmp_path):
    snaps = read_table(spark, sf001, "loan_snapshots")
    assert backfill_daily_clean(spark, snaps, str(tmp_path / "s"), "2021-07-02", "2021-07-01").count() == 0


def test_rewrite_window_is_repeatable_and_refuses_to_leave_stale_days(spark, sf001, tmp_path):
    snaps = read_table(spark, sf001, "loan_snapshots")
    store = str(tmp_path / "store")
    land_snapshots(snaps, store)
    once = multiset(rewrite_window(spark, store, snaps, "2021-08-31", 3))
    twice = multiset(rewrite_window(spark, store, snaps, "2021-08-31", 3))
    assert once == twice
    inside = F.col("mis_date_d").between(dt.date(2021, 8, 29), dt.date(2021, 8, 31))
    assert multiset(read_snapshot_store(spark, store).where(~inside)) == multiset(snaps.where(~inside))
    assert multiset(read_snapshot_store(spark, store).where(inside)) == multiset(snapshot_dedup_latest_load(snaps.where(inside)))
    before = multiset(read_snapshot_store(spark, store))
    with pytest.raises(ValueError, match="2021-08-31"):
        rewrite_window(spark, store, snaps.where(F.col("mis_date_d") != dt.date(2021, 8, 31)), "2021-08-31", 2)
    assert multiset(read_snapshot_store(spark, store)) == before


def test_customer_upsert_laws(spark, sf01, tmp_path):
    captures = read_table(spark, sf01, "customer_versions")
    store = str(tmp_path / "latest")
    merge_customer_captures(spark, store, captures.where(F.col("date") < "20210801"), buckets=8)
    batch = captures.where(F.col("date") >= "20210801")
    merged = multiset(merge_customer_captures(spark, store, batch, buckets=8))
    again = multiset(merge_customer_captures(spark, store, batch, buckets=8))
    assert merged == again
    all_at_once = customer_refresh(captures)
    assert sorted(r[:8] for r in merged) == multiset(all_at_once)
    assert len(merged) == all_at_once.count()


def test_collateral_landing_quarantines_invalid_payloads(spark, sf1, tmp_path):
    docs = read_documents(spark, table_path(sf1, "collateral_docs"))
    out = collateral_ingest(docs, str(tmp_path / "typed"), str(tmp_path / "quarantine"))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    assert out.count() + quarantined.count() == docs.count() and quarantined.count() > 0
    assert quarantined.columns == ["doc_id", "payload"]


def test_collateral_field_types(spark):
    # Made-up payloads for the test, one truncated and one with a dotted value.
    rows = [
        ("d1", 1, dt.datetime(2021, 1, 1), '{"type": "LAND", "value": 1200000000.0, "owner": {"cus_code": "42", "share_pct": 50}, "valuations": [{"a": 1}]}'),
        ("d2", 2, dt.datetime(2021, 1, 1), '{"type": "CAR", "value": "1.200.000.000", "note": "Ghi chú"}'),
        ("d3", 3, dt.datetime(2021, 1, 1), '{"type": "CAR", "val'),
        ("d4", 4, dt.datetime(2021, 1, 1), "[1, 2]"),
    ]
    docs = spark.createDataFrame(rows, "doc_id string, loan_id bigint, captured_at timestamp, payload string")
    typed, quarantine = typed_collateral(docs)
    got = {r["doc_id"]: r for r in typed.collect()}
    assert got["d1"]["value"] == 1.2e9 and got["d1"]["share_pct"] == 50.0 and got["d1"]["valuation_count"] == 1
    assert got["d2"]["value"] is None and got["d2"]["valuation_count"] is None and got["d2"]["note"] == "Ghi chú"
    assert sorted(r[0] for r in quarantine.collect()) == ["d3", "d4"]


def test_daily_clean_reports_counts(spark, sf01):
    snaps = read_table(spark, sf01, "loan_snapshots")
    out, read_obs, kept_obs = loan_daily_clean_with_counts(snaps, "2021-07-31")
    rows = out.collect()
    day = snaps.where(F.col("mis_date_d") == dt.date(2021, 7, 31))
    assert read_obs.get["rows"] == day.count()
    assert kept_obs.get["rows"] == len(rows)
    assert kept_obs.get["unreadable_eop"] == sum(1 for r in rows if r["eop"] is None)


def test_schedule_quarantine_reasons(spark):
    rows = [
        ("1", "20210801*20210901", "10*20", 20210710),
        (" 1", "20210801*20210901", "10*20", 20210710),
        ("2", "20210801", "10*20", 20210710),
        ("3", None, "10", 20210710),
        ("4", "20210801", "10", 20210710),
        ("4", "20210901", "11", 20210710),
        ("5", "20210801", "5", 20210601),
        ("6", "20210801*", "5*", 20210705),
    ]
    schedules = spark.createDataFrame(rows, "ID string, DATE string, AMOUNT string, mis_date int")
    instalments, quarantine = schedule_refresh(schedules, 20210701)
    reasons = {r["id"]: r["reason"] for r in quarantine.collect()}
    assert set(reasons) == {"2", "3", "4"} and "tied" in reasons["4"]
    got = sorted((r["id"], r["seq"], r["due_date"], r["amount"]) for r in instalments.collect())
    assert got == [
        ("1", 1, dt.date(2021, 8, 1), 10.0), ("1", 2, dt.date(2021, 9, 1), 20.0),
        ("6", 1, dt.date(2021, 8, 1), 5.0), ("6", 2, None, None),
    ]


def test_run_request_quarantine_names_column_and_reason(spark, sf01):
    requests = read_table(spark, sf01, "run_requests")
    valid, quarantine = validate_run_requests(requests)
    bad_ids = {r[0] for r in quarantine.select("request_id").distinct().collect()}
    assert valid.count() + len(bad_ids) == requests.count()
    assert quarantine.where(F.col("column") == "run_mode").count() > 0
    assert set(quarantine.columns) == {"request_id", "column", "reason"}


def test_bounded_files_per_partition(spark, sf001, tmp_path):
    import glob

    from daybook.sources.store import write_partitioned

    snaps = read_table(spark, sf001, "loan_snapshots")
    path = str(tmp_path / "spread")
    write_partitioned(snaps, path, "mis_date_d", files_per_partition=2, spread_by="loan_id")
    day_dirs = glob.glob(path + "/mis_date_d=*")
    assert all(len(glob.glob(d + "/*.parquet")) <= 2 for d in day_dirs)
    assert multiset(read_snapshot_store(spark, path)) == multiset(snaps)


def test_schedule_refresh_writes_instalments_and_quarantine(spark, sf01, tmp_path):
    from daybook.plans.schedules import write_schedule_refresh

    schedules = read_table(spark, sf01, "repayment_schedules")
    out = write_schedule_refresh(spark, schedules, str(tmp_path / "refresh"))
    instalments, quarantine = schedule_refresh(schedules)
    assert multiset(out) == multiset(instalments)
    assert multiset(spark.read.parquet(str(tmp_path / "refresh" / "quarantine"))) == multiset(quarantine)


def test_documents_from_json_lines_land_the_same(spark, sf1, tmp_path):
    docs = read_documents(spark, table_path(sf1, "collateral_docs"))
    json_dir = str(tmp_path / "docs_json")
    micros = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    docs.write.options(**micros).json(json_dir)
    from_json_lines = read_documents(spark, json_dir, fmt="json", options=micros)
    a = collateral_ingest(from_json_lines, str(tmp_path / "a"), str(tmp_path / "qa"))
    b = collateral_ingest(docs, str(tmp_path / "b"), str(tmp_path / "qb"))
    assert multiset(a) == multiset(b)


def test_daily_run_covers_its_rewrite_window():
    from daybook.plans.runs import window_of

    base = {"run_mode": "daily", "run_date": dt.date(2021, 7, 31), "start_date": None, "end_date": None, "start_time": None, "end_time": None}
    assert window_of({**base, "rewrite_date_window": 1}).date_bounds() == (dt.date(2021, 7, 31), dt.date(2021, 7, 31))
    assert window_of({**base, "rewrite_date_window": 7}).date_bounds() == (dt.date(2021, 7, 25), dt.date(2021, 7, 31))
    explicit = {**base, "start_date": dt.date(2021, 7, 1), "end_date": dt.date(2021, 7, 2), "rewrite_date_window": 7}
    assert window_of(explicit).date_bounds() == (dt.date(2021, 7, 1), dt.date(2021, 7, 2))
    assert window_of({**base, "run_mode": "monthly", "rewrite_date_window": 7}).date_bounds() == (dt.date(2021, 7, 1), dt.date(2021, 7, 31))
