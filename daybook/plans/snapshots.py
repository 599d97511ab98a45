"""Snapshot-table housekeeping: latest load per loan and date, duplicate and
late-load reports, data-quality counts and day completeness.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.money import is_decimal_text, read_money_double
from daybook.operators.filters import as_date
from daybook.operators.spine import day_range
from daybook.operators.versions import latest_by
from daybook.plans.sql import money
from daybook.sources.tables import read_table

SNAPSHOT_KEY = ["loan_id", "mis_date_d"]


def reporting_calendar(snapshots: DataFrame) -> DataFrame:
    """Each reporting date of the table with the previous and next reporting dates.

    One row per distinct date: its size is bounded by the calendar, not by the
    data, so joining it by broadcast is safe.
    """
    dates = snapshots.select("mis_date_d").where(F.col("mis_date_d").isNotNull()).distinct()
    order = Window.orderBy("mis_date_d")
    return dates.select("mis_date_d", F.lag("mis_date_d").over(order).alias("prev_date"), F.lead("mis_date_d").over(order).alias("next_date"))


def snapshot_dedup_latest_load(snapshots: DataFrame) -> DataFrame:
    """One row per loan and reporting date: the most recently loaded version.

    Rows equal in loan, date and load time are identical copies, so which copy
    survives does not matter; the plan is a partial ``WindowGroupLimit`` before
    the shuffle on (loan, date) and a final one after it.
    """
    return latest_by(snapshots, SNAPSHOT_KEY, [F.col("etl_ts").desc()])


def snapshot_dedup_latest_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_dedup_latest_load(read_table(spark, tables_dir, "loan_snapshots"))


SNAPSHOT_DEDUP_LATEST_LOAD_SQL = """
SELECT DISTINCT s.* FROM loan_snapshots s
JOIN (SELECT loan_id, mis_date_d, max(etl_ts) AS etl_ts FROM loan_snapshots GROUP BY 1, 2) m
  ON s.loan_id = m.loan_id AND s.mis_date_d = m.mis_date_d AND s.etl_ts = m.etl_ts
"""


def duplicate_snapshot_report(snapshots: DataFrame) -> DataFrame:
    """Per reporting date: rows, loans appearing more than once, exact copies and conflicting loans.

    Three aggregation levels, each combined map-side before its shuffle:
    copies of a row collapse into one counted row inside every map task, so
    even a row re-loaded very many times sends at most one row per task
    across the network; the per-loan level then sees distinct rows only.
    """
    cols = snapshots.columns
    distinct_rows = snapshots.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_loan = distinct_rows.groupBy("mis_date_d", "loan_id").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    return per_loan.groupBy("mis_date_d").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count_if(F.col("_rows") > 1).alias("repeated_loans"),
        (F.sum("_rows") - F.sum("_versions")).cast("bigint").alias("exact_copies"),
        F.count_if(F.col("_versions") >= 2).alias("conflicting_loans"),
    )


def duplicate_snapshot_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_snapshot_report(read_table(spark, tables_dir, "loan_snapshots"))


DUPLICATE_SNAPSHOT_REPORT_SQL = """
WITH d AS (SELECT loan_id, mis_date_d, sector_id, ma_cn_pgd, ma_kh, t24_loan_code, du_no_cuoi_ky, ngay_vay, ngay_dao_han, etl_ts,
                  count(*) AS copies
           FROM loan_snapshots GROUP BY ALL),
l AS (SELECT mis_date_d, loan_id, sum(copies) AS n, count(*) AS versions FROM d GROUP BY 1, 2)
SELECT mis_date_d, CAST(sum(n) AS BIGINT) AS rows, count(*) FILTER (WHERE n > 1) AS repeated_loans,
       CAST(sum(n) - sum(versions) AS BIGINT) AS exact_copies, count(*) FILTER (WHERE versions >= 2) AS conflicting_loans
FROM l GROUP BY 1
"""


def late_load_report(snapshots: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per reporting date: rows, rows loaded ``late_after_days`` or more days after it, and the longest lag."""
    lag = F.datediff(F.to_date("etl_ts"), F.col("mis_date_d"))
    return snapshots.groupBy("mis_date_d").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag >= late_after_days).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def late_load_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_load_report(read_table(spark, tables_dir, "loan_snapshots"))


LATE_LOAD_REPORT_SQL = """
SELECT mis_date_d, count(*) AS rows,
       count(*) FILTER (WHERE CAST(etl_ts AS DATE) - mis_date_d >= 2) AS late_rows,
       CAST(max(CAST(etl_ts AS DATE) - mis_date_d) AS INT) AS max_lag_days
FROM loan_snapshots GROUP BY 1
"""


def snapshot_quality_check(snapshots: DataFrame, branches: DataFrame, products: DataFrame) -> DataFrame:
    """Per reporting date, counts of rows failing each basic validity check.

    Branch and product membership are left joins against the dimension keys;
    the planner broadcasts a dimension when its size is under the broadcast
    threshold, so the large, skewed fact side is not shuffled for them.
    """
    branch_keys = branches.select("ma_cn_pgd", F.lit(True).alias("_known_branch")).where(F.col("ma_cn_pgd").isNotNull()).distinct()
    product_keys = products.select("t24_loan_code", F.lit(True).alias("_known_product")).where(F.col("t24_loan_code").isNotNull()).distinct()
    rows = snapshots.join(branch_keys, "ma_cn_pgd", "left").join(product_keys, "t24_loan_code", "left")
    bal = read_money_double("du_no_cuoi_ky")
    return rows.groupBy("mis_date_d").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ma_cn_pgd").isNull()).alias("null_branch"),
        F.count_if(F.col("ma_cn_pgd").isNotNull() & F.col("_known_branch").isNull()).alias("unknown_branch"),
        F.count_if(F.col("t24_loan_code").isNotNull() & F.col("_known_product").isNull()).alias("unknown_product"),
        F.count_if(F.col("sector_id").isNull()).alias("null_sector"),
        F.count_if(~F.coalesce(is_decimal_text("du_no_cuoi_ky"), F.lit(False))).alias("bad_balance"),
        F.count_if(F.coalesce(bal < 0, F.lit(False))).alias("negative_balance"),
        F.count_if(F.col("ngay_dao_han").isNull()).alias("null_maturity"),
        F.count_if(F.coalesce(F.col("ngay_dao_han") < F.col("ngay_vay"), F.lit(False))).alias("maturity_before_start"),
    )


def snapshot_quality_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_quality_check(
        read_table(spark, tables_dir, "loan_snapshots"),
        read_table(spark, tables_dir, "branch_areas"),
        read_table(spark, tables_dir, "loan_products"),
    )


SNAPSHOT_QUALITY_CHECK_SQL = f"""
SELECT s.mis_date_d, count(*) AS rows,
  count(*) FILTER (WHERE s.ma_cn_pgd IS NULL) AS null_branch,
  count(*) FILTER (WHERE s.ma_cn_pgd IS NOT NULL AND b.ma_cn_pgd IS NULL) AS unknown_branch,
  count(*) FILTER (WHERE s.t24_loan_code IS NOT NULL AND p.t24_loan_code IS NULL) AS unknown_product,
  count(*) FILTER (WHERE s.sector_id IS NULL) AS null_sector,
  count(*) FILTER (WHERE {money('s.du_no_cuoi_ky')} IS NULL) AS bad_balance,
  count(*) FILTER (WHERE {money('s.du_no_cuoi_ky')} < 0) AS negative_balance,
  count(*) FILTER (WHERE s.ngay_dao_han IS NULL) AS null_maturity,
  count(*) FILTER (WHERE s.ngay_dao_han < s.ngay_vay) AS maturity_before_start
FROM loan_snapshots s
LEFT JOIN branch_areas b ON s.ma_cn_pgd = b.ma_cn_pgd
LEFT JOIN loan_products p ON s.t24_loan_code = p.t24_loan_code
GROUP BY 1
"""


def snapshot_day_completeness(snapshots: DataFrame, start: dt.date | str = dt.date(2021, 6, 1), end: dt.date | str = dt.date(2021, 8, 31)) -> DataFrame:
    """For each calendar day of a range: rows, distinct loans, a missing flag and the change in loans.

    Per-day counts are one aggregation over the date-filtered scan; the day
    spine and the day-over-day change work on one row per calendar day.
    """
    lo, hi = as_date(start), as_date(end)
    spark = snapshots.sparkSession
    per_day = (
        snapshots.where(F.col("mis_date_d").between(F.lit(lo), F.lit(hi)))
        .groupBy(F.col("mis_date_d").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("loan_id").alias("loans"))
    )
    days = day_range(spark, lo, hi)
    full = days.join(per_day, "day", "left").select(
        "day", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans")
    )
    return full.select(
        "day",
        "rows",
        "loans",
        (F.col("rows") == 0).alias("missing"),
        (F.col("loans") - F.lag("loans").over(Window.orderBy("day"))).alias("loans_change"),
    )


def snapshot_day_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_day_completeness(read_table(spark, tables_dir, "loan_snapshots"))


SNAPSHOT_DAY_COMPLETENESS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2021-06-01', DATE '2021-09-01', INTERVAL 1 DAY) t(d)),
c AS (SELECT mis_date_d AS day, count(*) AS rows, count(DISTINCT loan_id) AS loans FROM loan_snapshots
      WHERE mis_date_d BETWEEN DATE '2021-06-01' AND DATE '2021-08-31' GROUP BY 1)
SELECT days.day, CAST(COALESCE(rows, 0) AS BIGINT) AS rows, CAST(COALESCE(loans, 0) AS BIGINT) AS loans,
       COALESCE(rows, 0) = 0 AS missing,
       CAST(COALESCE(loans, 0) - lag(COALESCE(loans, 0)) OVER (ORDER BY days.day) AS BIGINT) AS loans_change
FROM days LEFT JOIN c ON days.day = c.day
"""
