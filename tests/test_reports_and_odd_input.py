"""Reports written beside a job's result, and input that is unusual but allowed."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from daybook.functions.money import read_money, read_money_double
from daybook.operators.versions import squash
from daybook.plans import lending, portfolio, runs, tables
from daybook.plans.collateral import typed_collateral
from daybook.plans.customers import customer_version_ranges, merge_customer_captures
from daybook.sources.schemas import CUSTOMER_VERSIONS
from daybook.sources.tables import read_table
from daybook.streaming.snapshots import read_ingested, snapshot_file_stream
from tests.compare import canon


def test_amounts_of_any_size_are_read(spark):
    df = spark.createDataFrame([("1e37",), ("0.004",), ("-0.004",), ("n/a",)], "v string")
    assert [r[0] for r in df.select(read_money_double("v")).collect()] == [1e37, 0.004, -0.004, None]
    assert float(df.where("v like '%.004'").agg(F.sum(F.abs(read_money("v")))).first()[0]) == 0.008
    with pytest.raises(Exception, match="32 integer digits"):
        df.agg(F.sum(read_money("v"))).collect()


def test_jobs_write_their_reports(spark, sf01, tmp_path):
    counts, union, flags, requests = (str(tmp_path / x) for x in ("counts", "union", "flags", "requests"))
    rows = lending.loan_daily_clean_job(spark, sf01, report_path=counts).collect()
    report = spark.read.parquet(counts).first()
    assert report.rows_read >= report.rows_kept == len(rows)
    assert report.unreadable_eop == sum(r.eop is None for r in rows)
    tables.checked_union_job(spark, sf01, report_path=union)
    assert [r[0] for r in spark.read.parquet(union).collect()] == ["etl_ts"]
    tables.parse_bool_cols_job(spark, sf01, quarantine_path=flags)
    assert canon(spark.read.parquet(flags).collect()) == canon(tables.flag_quarantine_job(spark, sf01).collect())
    runs.run_request_validate_job(spark, sf01, quarantine_path=requests)
    assert spark.read.parquet(requests).count() > 0


def test_keyed_table_takes_empty_batches_and_one_bucket_count(spark, sf001, tmp_path):
    captures = read_table(spark, sf001, "customer_versions")
    store = str(tmp_path / "latest")
    os.mkdir(store)
    assert merge_customer_captures(spark, store, captures.limit(0), 4).count() == 0
    merged = merge_customer_captures(spark, store, captures, 4)
    assert merged.count() == captures.select("ma_kh").distinct().count()
    assert merge_customer_captures(spark, store, captures.limit(0), 4).count() == merged.count()
    with pytest.raises(ValueError, match="buckets"):
        merge_customer_captures(spark, store, captures, 8)


def test_broken_files_are_quarantined_and_later_files_load(spark, sf001, tmp_path):
    snaps = read_table(spark, sf001, "loan_snapshots").limit(20)
    landing, store, quarantine, cp = (str(tmp_path / x) for x in ("landing", "store", "quarantine", "cp"))
    os.mkdir(landing)
    # Made-up broken files: text under a Parquet name, a CSV file, a file cut short.
    for name, content in (("broken.parquet", b"not parquet at all"), ("rows.csv", b"loan_id,day\n1,2021-01-01\n"), ("short.parquet", b"PAR1")):
        (tmp_path / "landing" / name).write_bytes(content)
    snapshot_file_stream(spark, landing, store, quarantine, cp).awaitTermination()
    snaps.coalesce(1).write.parquet(str(tmp_path / "out"))
    good = next((tmp_path / "out").glob("*.parquet"))
    (tmp_path / "landing" / "no-ending").write_bytes(good.read_bytes())
    snapshot_file_stream(spark, landing, store, quarantine, cp).awaitTermination()
    assert read_ingested(spark, store).count() == 20
    kept = {p.name: p.read_bytes() for p in (tmp_path / "quarantine").glob("*/*/rows/*") if not p.name.startswith(".")}
    assert set(kept) == {"broken.parquet", "rows.csv", "short.parquet"} and kept["short.parquet"] == b"PAR1"


def test_payloads_hold_one_strict_json_object(spark):
    # Made-up payloads for the test.
    payloads = ['{"value": 5}', '{"value": 5} xyz', "{'value': 5}", '{"value": 5},{"value": 6}', '{"value": "Infinity"}', "", None]
    docs = spark.createDataFrame([(str(k), k, dt.datetime(2021, 1, 1), p) for k, p in enumerate(payloads)], "doc_id string, loan_id bigint, captured_at timestamp, payload string")
    typed, quarantine = typed_collateral(docs)
    assert {r.doc_id: r.value for r in typed.collect()} == {"0": 5.0, "4": None}
    assert {r.doc_id for r in quarantine.collect()} == {"1", "2", "3", "5", "6"}


def test_versions_and_capture_dates(spark):
    df = spark.createDataFrame([(7, None, "a"), (7, "2020", "b")], "ID int, date string, v string")
    assert squash(df, descending=False).first().v == "a" and squash(df).first().v == "b"
    captures = spark.createDataFrame([("c", *[None] * 7, d) for d in ("20210705", "2021-07-05")], CUSTOMER_VERSIONS)
    assert customer_version_ranges(captures).count() == 1


def test_closed_branches_leave_their_area(spark, sf001):
    row = read_table(spark, sf001, "loan_snapshots").limit(1)
    days = [dt.date(2021, 3, 1), dt.date(2021, 3, 2)]
    snaps = row.withColumns({"sector_id": F.lit(1000), "ma_cn_pgd": F.lit(" b1 "), "du_no_cuoi_ky": F.lit("5"), "mis_date_d": F.explode(F.array(*map(F.lit, days)))})
    branches = spark.createDataFrame([("B1", "North", dt.date(2020, 1, 1), days[0])], "ma_cn_pgd string, area_code string, opened_on date, closed_on date")
    assert {tuple(r) for r in portfolio.branch_area_history(snaps, branches).collect()} == {(days[0], "North", 1, 5.0), (days[1], None, 1, 5.0)}


def test_configured_jobs_apply_or_refuse_ranges(spark, sf01):
    base = {"run_mode": "daily", "run_date": dt.date(2021, 7, 31), "start_date": None, "end_date": None, "start_time": dt.datetime(2021, 7, 1), "end_time": dt.datetime(2021, 7, 2)}
    everything = {**base, "run_mode": "full_scan", "start_time": None, "end_time": None}
    for job in ("loan_daily_clean", "collateral_ingest"):
        assert runs.run_job(spark, sf01, {**base, "job_name": job}).count() < runs.run_job(spark, sf01, {**everything, "job_name": job}).count()
    for job in ("customer_refresh", "schedule_refresh", "loan_ytd_extract", "branch_balance_distribution"):
        with pytest.raises(ValueError, match="range"):
            runs.run_job(spark, sf01, {**base, "job_name": job})
