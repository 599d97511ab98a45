"""Plan shape: filters reach the Parquet scan, columns are pruned, the latest-row
filter becomes a partial window group limit, and no job runs Python per row."""

from __future__ import annotations

import re

import pytest

from daybook.sources.tables import read_table
from daybook.plans import calendar, customers, exposure, lending, postings, runs, schedules, snapshots


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_filters_reach_the_scan(spark, sf01):
    snapshots = read_table(spark, sf01, "loan_snapshots")
    # The job counts the whole day while it reads, so there only the date can reach the scan.
    assert "PushedFilters: [IsNotNull(mis_date_d), EqualTo(mis_date_d,2021-07-31)]" in plan_text(lending.loan_daily_clean_with_counts(snapshots)[0])
    text = plan_text(lending.loan_daily_clean(snapshots))
    assert "PushedFilters: [IsNotNull(mis_date_d), IsNotNull(sector_id), EqualTo(mis_date_d,2021-07-31), GreaterThanOrEqual(sector_id,1000), LessThanOrEqual(sector_id,1999)]" in text
    assert "ReadSchema: struct<mis_date_d:date,sector_id:int,ma_cn_pgd:string,ma_kh:string,t24_loan_code:string,du_no_cuoi_ky:string>" in text


def test_ytd_balance_reads_only_the_columns_it_needs(spark, sf01):
    text = plan_text(lending.branch_ytd_balance_job(spark, sf01))
    assert "ReadSchema: struct<mis_date_d:date,sector_id:int,ma_cn_pgd:string,t24_loan_code:string,du_no_cuoi_ky:string>" in text
    assert "GreaterThanOrEqual(mis_date_d,2020-12-31)" in text


def test_latest_row_uses_a_partial_window_group_limit(spark, sf01):
    text = plan_text(snapshots.snapshot_dedup_latest_load_job(spark, sf01))
    assert "WindowGroupLimit" in text and "Partial" in text


JOBS = [
    lending.branch_ytd_balance_job,
    lending.area_balance_ytd_job,
    lending.branch_balance_distribution_job,
    lending.branch_balance_change_job,
    snapshots.duplicate_snapshot_report_job,
    snapshots.snapshot_quality_check_job,
    exposure.customer_exposure_daily_job,
    exposure.top_balances_job,
    schedules.schedule_balance_gap_job,
    customers.customer_version_ranges_job,
    postings.posting_daily_totals_job,
    runs.run_request_coverage_job,
    calendar.date_spine_job,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_the_plan(spark, sf01, job):
    text = plan_text(job(spark, sf01))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_histogram_bounds_are_computed_once(spark, sf01):
    df = lending.branch_balance_distribution_job(spark, sf01)
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    assert len(set(re.findall(r"subquery#(\d+)", final))) == 1
    assert "ReusedSubquery" in final


def test_duplicate_report_combines_copies_before_shuffling(spark, sf01):
    df = snapshots.duplicate_snapshot_report_job(spark, sf01)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "REPARTITION_BY_COL" not in plan_text(df)
    assert text.count("HashAggregate") >= 6


def test_coverage_joins_requests_to_per_date_counts(spark, sf01):
    text = plan_text(runs.run_request_coverage_job(spark, sf01))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_rollforward_reduces_copies_before_shuffling(spark, sf01):
    from daybook.plans import portfolio

    text = plan_text(portfolio.branch_rollforward_job(spark, sf01))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "SortMergeJoin" not in text and "CartesianProduct" not in text


def test_rollforward_balances_add_up(spark, sf01):
    from daybook.plans import portfolio

    for r in portfolio.branch_rollforward_job(spark, sf01).collect():
        assert abs(r["opening"] + r["new_balance"] - r["left_balance"] + r["continuing_change"] - r["closing"]) < 1e-3


def test_balance_change_computes_totals_once_without_joining_them(spark, sf01):
    text = plan_text(lending.branch_balance_change_job(spark, sf01))
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "du_no_cuoi_ky" in line]
    assert len(scans) == 1


def test_posting_totals_use_hash_aggregation(spark, sf01):
    for job in (postings.posting_daily_totals_job, postings.posting_quality_check_job):
        text = plan_text(job(spark, sf01))
        assert "SortAggregate" not in text and "ObjectHashAggregate" not in text
