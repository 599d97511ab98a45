"""Point-in-time views of the loan book: customer exposure, maturity profile,
new loans by week, top balances, balance quantiles, distinct customers and
repeatable samples.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import week_start, yyyymm
from daybook.functions.money import exact_total, read_money, read_money_double, read_money_if_exact
from daybook.operators.filters import as_date, code_between
from daybook.operators.sampling import sample_exact_by_key, sample_fraction_by_key, top_n
from daybook.operators.stats import approx_quantiles
from daybook.operators.versions import latest_by
from daybook.plans.sql import money
from daybook.sources.tables import read_table

REPORT_DAY = dt.date(2021, 8, 31)


def latest_in_scope_loans(snapshots: DataFrame, day: dt.date | str) -> DataFrame:
    """One row per loan on ``day`` among sector 1000-1999 rows: the latest load."""
    rows = snapshots.where((F.col("mis_date_d") == F.lit(as_date(day))) & code_between("sector_id", 1000, 1999))
    return latest_by(rows, "loan_id", [F.col("etl_ts").desc()])


def customer_exposure_daily(snapshots: DataFrame, day: dt.date | str = REPORT_DAY) -> DataFrame:
    """Each customer's in-scope balance and number of loans on one day, each loan counted once."""
    loans = latest_in_scope_loans(snapshots.select("loan_id", "mis_date_d", "sector_id", "ma_kh", "du_no_cuoi_ky", "etl_ts"), day)
    return (
        loans.select("loan_id", F.trim("ma_kh").alias("ma_kh"), read_money("du_no_cuoi_ky").alias("v"))
        .where(F.col("ma_kh").isNotNull())
        .groupBy("ma_kh")
        .agg(F.count_distinct("loan_id").alias("loans"), exact_total(F.col("v")).alias("exposure"))
    )


def customer_exposure_daily_job(spark: SparkSession, tables_dir: str, day: dt.date | str = REPORT_DAY) -> DataFrame:
    return customer_exposure_daily(read_table(spark, tables_dir, "loan_snapshots"), day)


_LATEST_IN_SCOPE_SQL = """
SELECT * FROM loan_snapshots
WHERE mis_date_d = DATE '2021-08-31' AND sector_id BETWEEN 1000 AND 1999
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY etl_ts DESC) = 1
"""

CUSTOMER_EXPOSURE_DAILY_SQL = f"""
SELECT trim(ma_kh) AS ma_kh, count(DISTINCT loan_id) AS loans,
       CAST(COALESCE(sum({money('du_no_cuoi_ky')}), 0) AS DOUBLE) AS exposure
FROM ({_LATEST_IN_SCOPE_SQL}) WHERE ma_kh IS NOT NULL GROUP BY 1
"""


def maturity_profile_by_month(snapshots: DataFrame, day: dt.date | str = REPORT_DAY) -> DataFrame:
    """In-scope loans and balance on one day by the month (``yyyyMM``) in which they mature."""
    loans = latest_in_scope_loans(snapshots.select("loan_id", "mis_date_d", "sector_id", "ngay_dao_han", "du_no_cuoi_ky", "etl_ts"), day)
    return loans.groupBy(yyyymm("ngay_dao_han").alias("maturity_month")).agg(
        F.count(F.lit(1)).alias("loans"), exact_total(read_money("du_no_cuoi_ky")).alias("balance")
    )


def maturity_profile_by_month_job(spark: SparkSession, tables_dir: str, day: dt.date | str = REPORT_DAY) -> DataFrame:
    return maturity_profile_by_month(read_table(spark, tables_dir, "loan_snapshots"), day)


MATURITY_PROFILE_BY_MONTH_SQL = f"""
SELECT strftime(ngay_dao_han, '%Y%m') AS maturity_month, count(*) AS loans,
       CAST(COALESCE(sum({money('du_no_cuoi_ky')}), 0) AS DOUBLE) AS balance
FROM ({_LATEST_IN_SCOPE_SQL}) GROUP BY 1
"""


def new_loans_by_week(snapshots: DataFrame, since: dt.date | str = dt.date(2021, 1, 1)) -> DataFrame:
    """Loans started in each week (Monday) since a date, by product, from each loan's latest row."""
    latest = latest_by(
        snapshots.select("loan_id", "mis_date_d", "etl_ts", "ngay_vay", "t24_loan_code"),
        "loan_id",
        [F.col("mis_date_d").desc_nulls_last(), F.col("etl_ts").desc()],
    )
    started = latest.where(F.col("ngay_vay") >= F.lit(as_date(since)))
    return started.groupBy(week_start("ngay_vay").alias("week_start"), F.col("t24_loan_code").alias("product_code")).agg(
        F.count(F.lit(1)).alias("new_loans")
    )


def new_loans_by_week_job(spark: SparkSession, tables_dir: str, since: dt.date | str = dt.date(2021, 1, 1)) -> DataFrame:
    return new_loans_by_week(read_table(spark, tables_dir, "loan_snapshots"), since)


NEW_LOANS_BY_WEEK_SQL = """
WITH l AS (SELECT * FROM loan_snapshots QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY mis_date_d DESC, etl_ts DESC) = 1)
SELECT CAST(date_trunc('week', ngay_vay) AS DATE) AS week_start, t24_loan_code AS product_code, count(*) AS new_loans
FROM l WHERE ngay_vay >= DATE '2021-01-01' GROUP BY 1, 2
"""


def top_balances(snapshots: DataFrame, day: dt.date | str = REPORT_DAY, n: int = 100) -> DataFrame:
    """The ``n`` rows of one day with the largest readable balances, ranked from 1."""
    rows = snapshots.where(F.col("mis_date_d") == F.lit(as_date(day))).select(
        "loan_id", "ma_cn_pgd", "ma_kh", "t24_loan_code", read_money_double("du_no_cuoi_ky").alias("_bal"), read_money_if_exact("du_no_cuoi_ky").alias("_exact"), "etl_ts"
    )
    rows = rows.where(F.col("_bal").isNotNull())
    ranked = top_n(rows, n, [F.col("_bal").desc(), F.col("_exact").desc(), F.col("loan_id").asc(), F.col("etl_ts").desc()])
    return ranked.select("rank", "loan_id", "ma_cn_pgd", "ma_kh", "t24_loan_code", F.col("_bal").alias("balance"), "etl_ts")


def top_balances_job(spark: SparkSession, tables_dir: str, day: dt.date | str = REPORT_DAY, n: int = 100) -> DataFrame:
    return top_balances(read_table(spark, tables_dir, "loan_snapshots"), day, n)


TOP_BALANCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY b DESC, loan_id, etl_ts DESC) AS INT) AS rank, loan_id, ma_cn_pgd, ma_kh, t24_loan_code,
       CAST(b AS DOUBLE) AS balance, etl_ts
FROM (SELECT *, {money('du_no_cuoi_ky')} AS b FROM loan_snapshots WHERE mis_date_d = DATE '2021-08-31')
WHERE b IS NOT NULL ORDER BY b DESC, loan_id, etl_ts DESC LIMIT 100
"""


def approx_balance_quantiles(snapshots: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate p50, p90, p99 of sector 1000-1999 readable balances per date."""
    rows = snapshots.where(code_between("sector_id", 1000, 1999)).select("mis_date_d", read_money_double("du_no_cuoi_ky").alias("v"))
    return approx_quantiles(rows, "mis_date_d", "v", accuracy=accuracy)


def approx_balance_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_balance_quantiles(read_table(spark, tables_dir, "loan_snapshots"))


def approx_distinct_customers(snapshots: DataFrame, day: dt.date | str = REPORT_DAY, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct customers (HyperLogLog++, relative error ``rsd``) per branch on one day."""
    rows = snapshots.where((F.col("mis_date_d") == F.lit(as_date(day))) & F.col("ma_cn_pgd").isNotNull())
    return rows.groupBy(F.col("ma_cn_pgd").alias("branch_code")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(F.trim("ma_kh"), rsd).alias("customers")
    )


def approx_distinct_customers_job(spark: SparkSession, tables_dir: str, day: dt.date | str = REPORT_DAY) -> DataFrame:
    return approx_distinct_customers(read_table(spark, tables_dir, "loan_snapshots"), day)


def sample_loans(snapshots: DataFrame, p: float = 0.01, seed: int = 42) -> DataFrame:
    """Every row of the loans whose seeded hash falls below ``p``."""
    return sample_fraction_by_key(snapshots, p, seed, "loan_id")


def sample_fraction_job(spark: SparkSession, tables_dir: str, p: float = 0.01, seed: int = 42) -> DataFrame:
    return sample_loans(read_table(spark, tables_dir, "loan_snapshots"), p, seed)


SAMPLE_FRACTION_SQL = """
SELECT * FROM loan_snapshots
WHERE CAST(('0x' || substr(md5('42:' || CAST(loan_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.01
"""


def sample_day_rows(snapshots: DataFrame, day: dt.date | str = REPORT_DAY, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of one day, ordered by seeded key hash, load time and balance text."""
    rows = snapshots.where(F.col("mis_date_d") == F.lit(as_date(day)))
    return sample_exact_by_key(rows, n, seed, "loan_id", [F.col("etl_ts").asc(), F.col("du_no_cuoi_ky").asc_nulls_first()])


def sample_exact_job(spark: SparkSession, tables_dir: str, day: dt.date | str = REPORT_DAY, n: int = 1000, seed: int = 42) -> DataFrame:
    return sample_day_rows(read_table(spark, tables_dir, "loan_snapshots"), day, n, seed)


SAMPLE_EXACT_SQL = """
SELECT * FROM loan_snapshots WHERE mis_date_d = DATE '2021-08-31'
ORDER BY md5('42:' || CAST(loan_id AS VARCHAR)), etl_ts, du_no_cuoi_ky NULLS FIRST LIMIT 1000
"""
