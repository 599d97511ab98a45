"""Every job that has a DuckDB statement of its result gives the same rows as DuckDB running it
over the same tables, on the regular tables and on the odd-row tables."""

from __future__ import annotations

import pytest

from daybook.plans import backfill, balances, calendar, collateral, customers, exposure, features, history, lending, mart, portfolio, postings, reconciliation, runs, schedules, snapshots, tables
from tests.compare import assert_same_rows

CASES = [
    (tables.rename_cols_job, tables.RENAME_COLS_SQL),
    (tables.affix_cols_job, tables.AFFIX_COLS_SQL),
    (tables.select_common_job, tables.SELECT_COMMON_SQL),
    (tables.trim_cols_job, tables.TRIM_COLS_SQL),
    (tables.upper_cols_job, tables.UPPER_COLS_SQL),
    (tables.lower_cols_job, tables.LOWER_COLS_SQL),
    (tables.convert_to_int_job, tables.CONVERT_TO_INT_SQL),
    (tables.parse_bool_cols_job, tables.PARSE_BOOL_COLS_SQL),
    (tables.add_rows_job, tables.ADD_ROWS_SQL),
    (tables.empty_clone_job, tables.EMPTY_CLONE_SQL),
    (tables.missing_columns_job, tables.MISSING_COLUMNS_SQL),
    (portfolio.branch_area_history_job, portfolio.BRANCH_AREA_HISTORY_SQL),
    (tables.checked_union_job, tables.CHECKED_UNION_SQL),
    (schedules.explode_schedules_padded_job, schedules.EXPLODE_SCHEDULES_PADDED_SQL),
    (schedules.schedule_refresh_job, schedules.SCHEDULE_REFRESH_SQL),
    (schedules.schedule_due_by_month_job, schedules.SCHEDULE_DUE_BY_MONTH_SQL),
    (schedules.schedule_balance_gap_job, schedules.SCHEDULE_BALANCE_GAP_SQL),
    (runs.parse_dates_job, runs.PARSE_DATES_SQL),
    (runs.run_window_filter_job, runs.RUN_WINDOW_FILTER_SQL),
    (runs.run_request_validate_job, runs.RUN_REQUEST_VALIDATE_SQL),
    (runs.run_request_coverage_job, runs.RUN_REQUEST_COVERAGE_SQL),
    (calendar.week_bounds_job, calendar.WEEK_BOUNDS_SQL),
    (calendar.month_bounds_job, calendar.MONTH_BOUNDS_SQL),
    (calendar.year_bounds_job, calendar.YEAR_BOUNDS_SQL),
    (calendar.shift_dates_job, calendar.SHIFT_DATES_SQL),
    (calendar.compare_dates_job, calendar.COMPARE_DATES_SQL),
    (calendar.date_spine_job, calendar.DATE_SPINE_SQL),
    (calendar.month_spine_job, calendar.MONTH_SPINE_SQL),
    (postings.business_date_job, postings.BUSINESS_DATE_SQL),
    (postings.epoch_to_timestamp_job, postings.EPOCH_TO_TIMESTAMP_SQL),
    (postings.posting_dedup_job, postings.POSTING_DEDUP_SQL),
    (postings.posting_daily_totals_job, postings.POSTING_DAILY_TOTALS_SQL),
    (postings.posting_increment_job, postings.POSTING_INCREMENT_SQL),
    (postings.posting_quality_check_job, postings.POSTING_QUALITY_CHECK_SQL),
    (lending.loan_ytd_extract_job, lending.LOAN_YTD_EXTRACT_SQL),
    (lending.loan_daily_clean_job, lending.LOAN_DAILY_CLEAN_SQL),
    (lending.branch_ytd_balance_job, lending.BRANCH_YTD_BALANCE_SQL),
    (lending.area_balance_ytd_job, lending.AREA_BALANCE_YTD_SQL),
    (lending.month_end_branch_balance_job, lending.MONTH_END_BRANCH_BALANCE_SQL),
    (lending.scope_balance_history_job, lending.SCOPE_BALANCE_HISTORY_SQL),
    (lending.branch_balance_change_job, lending.BRANCH_BALANCE_CHANGE_SQL),
    (lending.branch_balance_distribution_job, lending.BRANCH_BALANCE_DISTRIBUTION_SQL),
    (lending.normal_overlay_job, lending.NORMAL_OVERLAY_SQL),
    (snapshots.snapshot_dedup_latest_load_job, snapshots.SNAPSHOT_DEDUP_LATEST_LOAD_SQL),
    (snapshots.duplicate_snapshot_report_job, snapshots.DUPLICATE_SNAPSHOT_REPORT_SQL),
    (snapshots.late_load_report_job, snapshots.LATE_LOAD_REPORT_SQL),
    (snapshots.snapshot_quality_check_job, snapshots.SNAPSHOT_QUALITY_CHECK_SQL),
    (snapshots.snapshot_day_completeness_job, snapshots.SNAPSHOT_DAY_COMPLETENESS_SQL),
    (exposure.customer_exposure_daily_job, exposure.CUSTOMER_EXPOSURE_DAILY_SQL),
    (exposure.maturity_profile_by_month_job, exposure.MATURITY_PROFILE_BY_MONTH_SQL),
    (exposure.new_loans_by_week_job, exposure.NEW_LOANS_BY_WEEK_SQL),
    (exposure.top_balances_job, exposure.TOP_BALANCES_SQL),
    (exposure.sample_fraction_job, exposure.SAMPLE_FRACTION_SQL),
    (exposure.sample_exact_job, exposure.SAMPLE_EXACT_SQL),
    (customers.customer_refresh_job, customers.CUSTOMER_REFRESH_SQL),
    (customers.customer_version_ranges_job, customers.CUSTOMER_VERSION_RANGES_SQL),
    (collateral.collateral_ingest_job, collateral.COLLATERAL_INGEST_SQL),
    (collateral.loan_to_value_job, collateral.LOAN_TO_VALUE_SQL),
    (backfill.backfill_daily_clean_job, backfill.BACKFILL_DAILY_CLEAN_SQL),
    (portfolio.product_group_balance_job, portfolio.PRODUCT_GROUP_BALANCE_SQL),
    (portfolio.branch_rollforward_job, portfolio.BRANCH_ROLLFORWARD_SQL),
    (portfolio.exposure_by_customer_type_job, portfolio.EXPOSURE_BY_CUSTOMER_TYPE_SQL),
    (reconciliation.posting_balance_reconciliation_job, reconciliation.POSTING_BALANCE_RECONCILIATION_SQL),
    (reconciliation.loan_arrears_job, reconciliation.LOAN_ARREARS_SQL),
    (mart.loan_mart_job, mart.LOAN_MART_SQL),
    (mart.loan_book_cube_job, mart.LOAN_BOOK_CUBE_SQL),
    (history.scope_periods_job, history.SCOPE_PERIODS_SQL),
    (history.snapshot_change_log_job, history.SNAPSHOT_CHANGE_LOG_SQL),
    (customers.customer_identity_groups_job, customers.CUSTOMER_IDENTITY_GROUPS_SQL),
    (balances.balance_restatement_job, balances.BALANCE_RESTATEMENT_SQL),
    (balances.loan_average_balance_job, balances.LOAN_AVERAGE_BALANCE_SQL),
    (balances.balance_outliers_job, balances.BALANCE_OUTLIERS_SQL),
    (features.customer_features_job, features.CUSTOMER_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf01, duck01, job, sql):
    assert_same_rows(job(spark, sf01), duck01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)
