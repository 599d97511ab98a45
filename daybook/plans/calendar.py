"""Calendar jobs over the snapshot table: period bounds of reporting dates,
shifted maturities, start-to-maturity gaps and day or month spines of loans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import (
    last_year_end,
    month_end,
    month_start,
    prev_month_end,
    prev_month_start,
    shift_date,
    week_end,
    week_start,
    year_start,
    yyyymm,
)
from daybook.operators.filters import as_date
from daybook.operators.spine import days_between, months_between_inclusive
from daybook.sources.tables import read_table


def _reporting_dates(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("mis_date_d").where(F.col("mis_date_d").isNotNull()).distinct()


def week_bounds(snapshots: DataFrame) -> DataFrame:
    """Monday and Sunday of the week of every reporting date."""
    return _reporting_dates(snapshots).select("mis_date_d", week_start("mis_date_d").alias("week_start"), week_end("mis_date_d").alias("week_end"))


def week_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return week_bounds(read_table(spark, tables_dir, "loan_snapshots"))


WEEK_BOUNDS_SQL = """
SELECT DISTINCT mis_date_d, CAST(date_trunc('week', mis_date_d) AS DATE) AS week_start,
       CAST(date_trunc('week', mis_date_d) AS DATE) + 6 AS week_end
FROM loan_snapshots WHERE mis_date_d IS NOT NULL
"""


def month_bounds(snapshots: DataFrame) -> DataFrame:
    """First and last day of the month of every reporting date, and of the month before."""
    d = "mis_date_d"
    return _reporting_dates(snapshots).select(
        d,
        month_start(d).alias("month_start"),
        month_end(d).alias("month_end"),
        prev_month_start(d).alias("last_month_start"),
        prev_month_end(d).alias("last_month_end"),
    )


def month_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_bounds(read_table(spark, tables_dir, "loan_snapshots"))


MONTH_BOUNDS_SQL = """
SELECT DISTINCT mis_date_d, CAST(date_trunc('month', mis_date_d) AS DATE) AS month_start, last_day(mis_date_d) AS month_end,
       CAST(date_trunc('month', mis_date_d) - INTERVAL 1 MONTH AS DATE) AS last_month_start,
       CAST(date_trunc('month', mis_date_d) AS DATE) - 1 AS last_month_end
FROM loan_snapshots WHERE mis_date_d IS NOT NULL
"""


def year_bounds(snapshots: DataFrame) -> DataFrame:
    """1 January of the year of every reporting date and the day before it."""
    return _reporting_dates(snapshots).select("mis_date_d", year_start("mis_date_d").alias("year_start"), last_year_end("mis_date_d").alias("last_year_end"))


def year_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_bounds(read_table(spark, tables_dir, "loan_snapshots"))


YEAR_BOUNDS_SQL = """
SELECT DISTINCT mis_date_d, CAST(date_trunc('year', mis_date_d) AS DATE) AS year_start,
       CAST(date_trunc('year', mis_date_d) AS DATE) - 1 AS last_year_end
FROM loan_snapshots WHERE mis_date_d IS NOT NULL
"""


def shift_dates(snapshots: DataFrame, months: int = 1, days: int = 3) -> DataFrame:
    """Each loan's maturity moved by calendar months (clamped to month end), then days."""
    pairs = snapshots.select("loan_id", "ngay_dao_han").where(F.col("ngay_dao_han").isNotNull()).distinct()
    return pairs.withColumn("shifted", shift_date("ngay_dao_han", months, days))


def shift_dates_job(spark: SparkSession, tables_dir: str, months: int = 1, days: int = 3) -> DataFrame:
    return shift_dates(read_table(spark, tables_dir, "loan_snapshots"), months, days)


SHIFT_DATES_SQL = """
SELECT DISTINCT loan_id, ngay_dao_han, CAST(ngay_dao_han + INTERVAL 1 MONTH AS DATE) + 3 AS shifted
FROM loan_snapshots WHERE ngay_dao_han IS NOT NULL
"""


def _loan_terms(snapshots: DataFrame) -> DataFrame:
    return (
        snapshots.select("loan_id", "ngay_vay", "ngay_dao_han")
        .where(F.col("ngay_vay").isNotNull() & F.col("ngay_dao_han").isNotNull())
        .distinct()
    )


def compare_dates(snapshots: DataFrame) -> DataFrame:
    """Signed days from start to maturity, with flags for reversed and same-day terms."""
    return _loan_terms(snapshots).select(
        "loan_id",
        "ngay_vay",
        "ngay_dao_han",
        F.datediff("ngay_dao_han", "ngay_vay").cast("int").alias("term_days"),
        (F.col("ngay_dao_han") < F.col("ngay_vay")).alias("maturity_before_start"),
        (F.col("ngay_dao_han") == F.col("ngay_vay")).alias("same_day"),
    )


def compare_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_dates(read_table(spark, tables_dir, "loan_snapshots"))


COMPARE_DATES_SQL = """
SELECT DISTINCT loan_id, ngay_vay, ngay_dao_han, CAST(ngay_dao_han - ngay_vay AS INT) AS term_days,
       ngay_dao_han < ngay_vay AS maturity_before_start, ngay_dao_han = ngay_vay AS same_day
FROM loan_snapshots WHERE ngay_vay IS NOT NULL AND ngay_dao_han IS NOT NULL
"""


def _live_periods(snapshots: DataFrame, periods: Callable[[Column, Column], Column], name: str) -> DataFrame:
    """Each loan's distinct periods over all its terms; terms are gathered before they expand, so no period is shuffled."""
    dated = snapshots.where(F.col("ngay_vay").isNotNull() & F.col("ngay_dao_han").isNotNull())
    terms = dated.groupBy("loan_id").agg(F.collect_set(F.struct("ngay_vay", "ngay_dao_han")).alias("terms"))
    spans = F.transform("terms", lambda t: periods(t["ngay_vay"], t["ngay_dao_han"]))
    return terms.select("loan_id", F.explode(F.array_distinct(F.flatten(spans))).alias(name))


def loan_date_spine(
    snapshots: DataFrame, window_start: dt.date | str = dt.date(2021, 6, 1), window_end: dt.date | str = dt.date(2021, 8, 31)
) -> DataFrame:
    """Every day each loan is live within the window, both ends included, one row per (loan, day)."""
    lo, hi = F.lit(as_date(window_start)), F.lit(as_date(window_end))
    return _live_periods(snapshots, lambda start, end: days_between(F.greatest(start, lo), F.least(end, hi)), "day")


def date_spine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loan_date_spine(read_table(spark, tables_dir, "loan_snapshots"))


DATE_SPINE_SQL = """
WITH t AS (SELECT DISTINCT loan_id, greatest(ngay_vay, DATE '2021-06-01') AS s, least(ngay_dao_han, DATE '2021-08-31') AS e
           FROM loan_snapshots WHERE ngay_vay IS NOT NULL AND ngay_dao_han IS NOT NULL)
SELECT DISTINCT loan_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM t WHERE s <= e
"""


def loan_month_spine(snapshots: DataFrame) -> DataFrame:
    """Every month (``yyyyMM``) each loan's life touches, one row per (loan, month)."""
    return _live_periods(snapshots, months_between_inclusive, "month").withColumn("month", yyyymm("month"))


def month_spine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loan_month_spine(read_table(spark, tables_dir, "loan_snapshots"))


MONTH_SPINE_SQL = """
WITH t AS (SELECT DISTINCT loan_id, CAST(date_trunc('month', ngay_vay) AS DATE) AS s, CAST(date_trunc('month', ngay_dao_han) AS DATE) AS e
           FROM loan_snapshots WHERE ngay_vay IS NOT NULL AND ngay_dao_han IS NOT NULL AND ngay_vay <= ngay_dao_han)
SELECT DISTINCT loan_id, strftime(CAST(unnest(generate_series(s, e, INTERVAL 1 MONTH)) AS DATE), '%Y%m') AS month FROM t
"""
