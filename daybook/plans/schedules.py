"""Repayment schedules: expand captured ``*``-delimited schedules into
instalment rows, keep each loan's latest capture, and reconcile schedules with
reported balances.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.money import difference, read_money, read_money_double, read_money_if_exact
from daybook.operators.filters import as_date, date_key_filter
from daybook.operators.multivalue import explode_aligned, split_literal
from daybook.plans.sql import money
from daybook.sources.tables import read_table

DELIMITER = "*"
FROM_KEY = 20210701


def explode_schedules_padded(schedules: DataFrame) -> DataFrame:
    """One row per instalment position of every captured schedule, the shorter list padded with NULL."""
    lists = schedules.select(
        "ID", "mis_date", split_literal("DATE", DELIMITER).alias("_d"), split_literal("AMOUNT", DELIMITER).alias("_a")
    )
    return explode_aligned(lists, ["_d", "_a"], ["due_text", "amount_text"], keep=("ID", "mis_date"), pad=True)


def explode_schedules_padded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explode_schedules_padded(read_table(spark, tables_dir, "repayment_schedules"))


EXPLODE_SCHEDULES_PADDED_SQL = """
WITH s AS (SELECT ID, mis_date, CASE WHEN DATE IS NULL THEN [] ELSE string_split(DATE, '*') END AS d,
                  CASE WHEN AMOUNT IS NULL THEN [] ELSE string_split(AMOUNT, '*') END AS a FROM repayment_schedules)
SELECT ID, mis_date, CAST(i AS INT) AS seq, d[i] AS due_text, a[i] AS amount_text
FROM s, LATERAL (SELECT unnest(range(1, greatest(len(d), len(a)) + 1)) AS i)
"""


def _due_date(piece: Column) -> Column:
    return F.when(piece.rlike(r"^[0-9]{8}$"), F.try_to_date(piece, "yyyyMMdd"))


def latest_schedules(schedules: DataFrame, from_key: int = FROM_KEY) -> tuple[DataFrame, DataFrame]:
    """Each loan's latest capture since ``from_key`` as ``(kept, quarantine)``.

    A loan is ``ID`` without surrounding spaces. Identical captures count
    once; distinct captures tied on the latest date, a NULL list or lists of
    unequal length send the loan to quarantine (``id, mis_date, reason``).
    Ranking and tie counting share one window partitioning, so the table is
    shuffled once, on the loan.
    """
    return _kept_and_quarantine(judged_schedules(schedules, from_key))


def judged_schedules(schedules: DataFrame, from_key: int = FROM_KEY) -> DataFrame:
    """The latest captures of each loan with their split lists, and in ``_reason`` why a loan is left out."""
    rows = date_key_filter(schedules, "mis_date", from_key).select(
        F.trim("ID").alias("id"), "mis_date", "DATE", "AMOUNT"
    ).distinct()
    by_loan = Window.partitionBy("id")
    ranked = rows.withColumn("_r", F.rank().over(by_loan.orderBy(F.col("mis_date").desc()))).where(F.col("_r") == 1)
    latest = ranked.withColumn("_ties", F.count(F.lit(1)).over(by_loan)).withColumns(
        {"_d": split_literal("DATE", DELIMITER), "_a": split_literal("AMOUNT", DELIMITER)}
    )
    reason = (
        F.when(F.col("_ties") > 1, F.lit("distinct captures tied on the latest date"))
        .when(F.col("DATE").isNull() | F.col("AMOUNT").isNull(), F.lit("missing DATE or AMOUNT list"))
        .when(F.size("_d") != F.size("_a"), F.lit("DATE and AMOUNT lists differ in length"))
    )
    return latest.withColumn("_reason", reason)


def _kept_and_quarantine(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    kept = latest.where(F.col("_reason").isNull()).select("id", "mis_date", "_d", "_a")
    quarantine = latest.where(F.col("_reason").isNotNull()).select("id", "mis_date", F.col("_reason").alias("reason")).distinct()
    return kept, quarantine


def schedule_instalments(schedules: DataFrame, from_key: int = FROM_KEY, read_amount: Callable[[Column], Column] = read_money) -> tuple[DataFrame, DataFrame]:
    """Instalments of each loan's latest schedule and the quarantine; ``read_amount`` turns amount text into numbers, by default exact ones to sum."""
    kept, quarantine = latest_schedules(schedules, from_key)
    return _instalments(kept, read_amount), quarantine


def _instalments(kept: DataFrame, read_amount: Callable[[Column], Column]) -> DataFrame:
    exploded = explode_aligned(kept, ["_d", "_a"], ["_due", "_amt"], keep=("id", "mis_date"), pad=False)
    return exploded.select("id", "seq", _due_date(F.col("_due")).alias("due_date"), read_amount(F.col("_amt")).alias("amount"), "mis_date")


def schedule_refresh(schedules: DataFrame, from_key: int = FROM_KEY) -> tuple[DataFrame, DataFrame]:
    """Latest schedule per loan since ``from_key``, one row per instalment, plus the quarantine."""
    return schedule_instalments(schedules, from_key, read_money_double)


def write_schedule_refresh(
    spark: SparkSession, schedules: DataFrame, out_path: str, from_key: int = FROM_KEY, save_mode: str = "overwrite"
) -> DataFrame:
    """Write the instalment table and the quarantine under ``out_path``; returns the instalments read back.

    ``out_path/instalments`` holds one row per instalment of each loan's latest
    schedule; ``out_path/quarantine`` holds the loans left out, with the reason.
    The captures are read and judged once; both outputs come from the kept rows.
    """
    root = out_path.rstrip("/")
    judged = judged_schedules(schedules, from_key).persist(StorageLevel.DISK_ONLY)
    try:
        kept, quarantine = _kept_and_quarantine(judged)
        _instalments(kept, read_money_double).write.mode(save_mode).parquet(root + "/instalments")
        quarantine.write.mode(save_mode).parquet(root + "/quarantine")
    finally:
        judged.unpersist()
    return spark.read.parquet(root + "/instalments")


def schedule_refresh_job(spark: SparkSession, tables_dir: str, from_key: int = FROM_KEY, out_path: str | None = None) -> DataFrame:
    """Refresh the instalment table into ``out_path`` (default: a new folder under the shared work folder)."""
    from daybook.sources.store import new_work_dir

    path = out_path or new_work_dir(spark, "schedules")
    return write_schedule_refresh(spark, read_table(spark, tables_dir, "repayment_schedules"), path, from_key)


def schedule_quarantine_job(spark: SparkSession, tables_dir: str, from_key: int = FROM_KEY) -> DataFrame:
    return schedule_refresh(read_table(spark, tables_dir, "repayment_schedules"), from_key)[1]


_REFRESH_SQL = """
WITH r AS (SELECT DISTINCT trim(ID) AS id, mis_date, DATE, AMOUNT FROM repayment_schedules WHERE mis_date >= 20210701),
t AS (SELECT * FROM r QUALIFY rank() OVER (PARTITION BY id ORDER BY mis_date DESC) = 1),
l AS (SELECT *, count(*) OVER (PARTITION BY id) AS ties FROM t),
ok AS (SELECT id, mis_date, string_split(DATE, '*') AS d, string_split(AMOUNT, '*') AS a FROM l
       WHERE ties = 1 AND DATE IS NOT NULL AND AMOUNT IS NOT NULL AND len(string_split(DATE, '*')) = len(string_split(AMOUNT, '*')))
SELECT id, CAST(i AS INT) AS seq,
       CASE WHEN regexp_full_match(d[i], '[0-9]{8}') THEN TRY_CAST(try_strptime(d[i], '%Y%m%d') AS DATE) END AS due_date,
       CASE WHEN regexp_full_match(trim(a[i]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(a[i]) AS DECIMAL(38,6)) END AS amount,
       mis_date
FROM ok, LATERAL (SELECT unnest(range(1, len(d) + 1)) AS i)
"""

SCHEDULE_REFRESH_SQL = f"SELECT id, seq, due_date, CAST(amount AS DOUBLE) AS amount, mis_date FROM ({_REFRESH_SQL})"


def schedule_due_by_month(schedules: DataFrame, from_key: int = FROM_KEY) -> DataFrame:
    """Instalments, loans and amount due per calendar month of the latest schedules."""
    from daybook.functions.dates import yyyymm

    instalments, _ = schedule_instalments(schedules, from_key)
    return instalments.groupBy(yyyymm("due_date").alias("due_month")).agg(
        F.count(F.lit(1)).alias("instalments"),
        F.count_distinct("id").alias("loans"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("amount"),
    )


def schedule_due_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule_due_by_month(read_table(spark, tables_dir, "repayment_schedules"))


SCHEDULE_DUE_BY_MONTH_SQL = f"""
SELECT strftime(due_date, '%Y%m') AS due_month, count(*) AS instalments, count(DISTINCT id) AS loans,
       CAST(COALESCE(sum(amount), 0) AS DOUBLE) AS amount
FROM ({_REFRESH_SQL}) GROUP BY 1
"""


def schedule_balance_gap(schedules: DataFrame, snapshots: DataFrame, day: dt.date | str = dt.date(2021, 8, 31), from_key: int = FROM_KEY) -> DataFrame:
    """Remaining scheduled repayments after ``day`` against each loan's reported balance on ``day``.

    Both sides are reduced to one row per loan before the join (instalments
    summed per loan, snapshots cut to the latest load of the day), so the join
    shuffles per-loan rows only.
    """
    d = as_date(day)
    instalments, _ = schedule_instalments(schedules, from_key)
    remaining = instalments.groupBy("id").agg(
        F.coalesce(F.sum(F.when(F.col("due_date") > F.lit(d), F.col("amount"))), F.lit(0)).alias("remaining")
    )
    day_rows = snapshots.where(F.col("mis_date_d") == F.lit(d)).select("loan_id", "etl_ts", "du_no_cuoi_ky")
    latest = day_rows.withColumn("_r", F.row_number().over(Window.partitionBy("loan_id").orderBy(F.col("etl_ts").desc()))).where(
        F.col("_r") == 1
    )
    balances = latest.select("loan_id", F.col("loan_id").cast("string").alias("id"), read_money_if_exact("du_no_cuoi_ky").alias("exact"), read_money_double("du_no_cuoi_ky").alias("balance"))
    joined = balances.join(remaining, "id")
    return joined.select(
        "loan_id",
        F.col("remaining").cast("double").alias("remaining"),
        "balance",
        difference(F.col("remaining"), F.col("exact"), F.col("remaining").cast("double"), F.col("balance")).alias("gap"),
    )


def schedule_balance_gap_job(spark: SparkSession, tables_dir: str, day: dt.date | str = dt.date(2021, 8, 31)) -> DataFrame:
    return schedule_balance_gap(read_table(spark, tables_dir, "repayment_schedules"), read_table(spark, tables_dir, "loan_snapshots"), day)


SCHEDULE_BALANCE_GAP_SQL = f"""
WITH rem AS (SELECT id, COALESCE(sum(amount) FILTER (WHERE due_date > DATE '2021-08-31'), 0) AS remaining FROM ({_REFRESH_SQL}) GROUP BY 1),
bal AS (SELECT loan_id, {money('du_no_cuoi_ky')} AS balance FROM loan_snapshots WHERE mis_date_d = DATE '2021-08-31'
        QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY etl_ts DESC) = 1)
SELECT b.loan_id, CAST(r.remaining AS DOUBLE) AS remaining, CAST(b.balance AS DOUBLE) AS balance,
       CAST(r.remaining - b.balance AS DOUBLE) AS gap
FROM bal b JOIN rem r ON r.id = CAST(b.loan_id AS VARCHAR)
"""
