"""Command line: run a daybook job over a table folder and write its result as Parquet.

    python -m daybook list
    python -m daybook run branch_ytd_balance --tables /data/loanbook --out /data/reports/branch_ytd \\
        --param run_date=2021-07-31 --mode overwrite

The same module runs under ``spark-submit`` (``spark-submit daybook/cli.py run ...``
with the package on the Python path); the session then comes from the
submit configuration.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from daybook.session import build_session
from daybook.plans import (
    backfill,
    balance_sketches,
    calendar,
    collateral,
    customers,
    exposure,
    history,
    lending,
    mart,
    portfolio,
    postings,
    reconciliation,
    runs,
    schedules,
    snapshots,
    tables,
)

# Jobs that read a table folder and return a result table.
JOBS: dict[str, Callable[..., DataFrame]] = {
    "loan_ytd_extract": lending.loan_ytd_extract_job,
    "loan_daily_clean": lending.loan_daily_clean_job,
    "branch_ytd_balance": lending.branch_ytd_balance_job,
    "area_balance_ytd": lending.area_balance_ytd_job,
    "month_end_branch_balance": lending.month_end_branch_balance_job,
    "scope_balance_history": lending.scope_balance_history_job,
    "branch_balance_change": lending.branch_balance_change_job,
    "branch_balance_distribution": lending.branch_balance_distribution_job,
    "normal_overlay": lending.normal_overlay_job,
    "snapshot_dedup_latest_load": snapshots.snapshot_dedup_latest_load_job,
    "duplicate_snapshot_report": snapshots.duplicate_snapshot_report_job,
    "late_load_report": snapshots.late_load_report_job,
    "snapshot_quality_check": snapshots.snapshot_quality_check_job,
    "snapshot_day_completeness": snapshots.snapshot_day_completeness_job,
    "week_bounds": calendar.week_bounds_job,
    "month_bounds": calendar.month_bounds_job,
    "year_bounds": calendar.year_bounds_job,
    "shift_dates": calendar.shift_dates_job,
    "compare_dates": calendar.compare_dates_job,
    "date_spine": calendar.date_spine_job,
    "month_spine": calendar.month_spine_job,
    "customer_exposure_daily": exposure.customer_exposure_daily_job,
    "maturity_profile_by_month": exposure.maturity_profile_by_month_job,
    "new_loans_by_week": exposure.new_loans_by_week_job,
    "top_balances": exposure.top_balances_job,
    "approx_balance_quantiles": exposure.approx_balance_quantiles_job,
    "approx_distinct_customers": exposure.approx_distinct_customers_job,
    "sample_fraction": exposure.sample_fraction_job,
    "sample_exact": exposure.sample_exact_job,
    "rename_cols": tables.rename_cols_job,
    "affix_cols": tables.affix_cols_job,
    "select_common": tables.select_common_job,
    "trim_cols": tables.trim_cols_job,
    "upper_cols": tables.upper_cols_job,
    "lower_cols": tables.lower_cols_job,
    "convert_to_int": tables.convert_to_int_job,
    "parse_bool_cols": tables.parse_bool_cols_job,
    "flag_quarantine": tables.flag_quarantine_job,
    "add_rows": tables.add_rows_job,
    "empty_clone": tables.empty_clone_job,
    "missing_columns": tables.missing_columns_job,
    "branch_area_history": portfolio.branch_area_history_job,
    "checked_union": tables.checked_union_job,
    "explode_schedules_padded": schedules.explode_schedules_padded_job,
    "schedule_refresh": schedules.schedule_refresh_job,
    "schedule_quarantine": schedules.schedule_quarantine_job,
    "schedule_due_by_month": schedules.schedule_due_by_month_job,
    "schedule_balance_gap": schedules.schedule_balance_gap_job,
    "customer_refresh": customers.customer_refresh_job,
    "customer_version_ranges": customers.customer_version_ranges_job,
    "posting_dedup": postings.posting_dedup_job,
    "posting_daily_totals": postings.posting_daily_totals_job,
    "posting_increment": postings.posting_increment_job,
    "posting_quality_check": postings.posting_quality_check_job,
    "business_date": postings.business_date_job,
    "epoch_to_timestamp": postings.epoch_to_timestamp_job,
    "parse_dates": runs.parse_dates_job,
    "run_request_validate": runs.run_request_validate_job,
    "run_request_quarantine": runs.run_request_quarantine_job,
    "run_request_coverage": runs.run_request_coverage_job,
    "run_window_filter": runs.run_window_filter_job,
    "config_driven_run": runs.config_driven_run,
    "loan_to_value": collateral.loan_to_value_job,
    "posting_balance_reconciliation": reconciliation.posting_balance_reconciliation_job,
    "loan_arrears": reconciliation.loan_arrears_job,
    "loan_mart": mart.loan_mart_job,
    "loan_book_cube": mart.loan_book_cube_job,
    "scope_periods": history.scope_periods_job,
    "snapshot_change_log": history.snapshot_change_log_job,
    "balance_sketch_rollup": balance_sketches.balance_sketch_rollup_job,
    "customer_identity_groups": customers.customer_identity_groups_job,
    "collateral_ingest": collateral.collateral_ingest_job,
    "backfill_daily_clean": backfill.backfill_daily_clean_job,
    "product_group_balance": portfolio.product_group_balance_job,
    "branch_rollforward": portfolio.branch_rollforward_job,
    "exposure_by_customer_type": portfolio.exposure_by_customer_type_job,
}


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def parse_params(pairs: list[str]) -> dict:
    params = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"--param takes key=value, got {pair!r}")
        params[key] = _value(value)
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="daybook", description="Run daybook jobs over a folder of loan-book tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding the tables (<name>.parquet)")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--mode", default="errorifexists", help="save mode for the result (default: fail if it exists)")
    run.add_argument("--param", action="append", default=[], help="job parameter as key=value; repeatable")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(f"daybook-{args.job}")
    params = parse_params(args.param)
    if args.job == "loan_daily_clean":
        return run_daily_clean(spark, args.tables, args.out, args.mode, params)
    result = JOBS[args.job](spark, args.tables, **params)
    result.write.mode(args.mode).parquet(args.out)
    return 0


def run_daily_clean(spark, tables_dir: str, out: str, mode: str, params: dict) -> int:
    """Write the daily clean-up and print the rows read, kept and kept with an unreadable balance."""
    from daybook.sources.tables import read_table

    result, read_obs, kept_obs = lending.loan_daily_clean_with_counts(read_table(spark, tables_dir, "loan_snapshots"), **params)
    result.write.mode(mode).parquet(out)
    kept = kept_obs.get
    print(f"rows read: {read_obs.get['rows']}, rows kept: {kept['rows']}, kept with unreadable balance: {kept['unreadable_eop']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
