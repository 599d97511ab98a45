"""Postings set against what the loan book reports: balance changes between
reporting dates, and repayments against the instalments that have fallen due.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.money import MONEY_TYPE, difference, exact_amount, read_money_double, read_money_if_exact
from daybook.operators.filters import as_date
from daybook.plans.postings import BANK_ZONE, with_business_date
from daybook.plans.schedules import FROM_KEY, _REFRESH_SQL, schedule_instalments
from daybook.plans.snapshots import reporting_calendar
from daybook.plans.sql import money
from daybook.sources.store import checkpointed, write_report
from daybook.sources.tables import read_table

TXN_TYPES = ("DISB", "REPAY", "INT", "FEE", "CARD_SPEND", "REVERSAL")


def period_days(snapshots: DataFrame) -> DataFrame:
    """For every day after the first reporting date, up to the last: the reporting date whose period it falls in.

    A period runs from the day after the previous reporting date. The table is
    bounded by the calendar, so events find their period by an equality join
    with a small table, however long or short the periods are.
    """
    periods = reporting_calendar(snapshots).where(F.col("prev_date").isNotNull())
    return periods.select(F.explode(F.sequence(F.date_add("prev_date", 1), F.col("mis_date_d"))).alias("business_date"), "mis_date_d")


def posting_nets(postings: DataFrame, posting_types: DataFrame, snapshots: DataFrame, zone: str = BANK_ZONE) -> DataFrame:
    """Signed total of each loan's postings per type and period; postings outside every period have no ``mis_date_d``.

    Copies of a posting collapse map-side into one row. A missing amount or an
    unknown type adds nothing.
    """
    once = with_business_date(postings, zone).groupBy("posting_id", "loan_id", "business_date", "txn_type").agg(F.max("amount").alias("amount"))
    signed = once.join(posting_types.select("txn_type", "balance_sign"), "txn_type", "left").withColumn("signed", exact_amount("amount") * F.col("balance_sign"))
    dated = signed.join(F.broadcast(period_days(snapshots)), "business_date", "left")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_TYPE)
    return dated.groupBy("loan_id", "mis_date_d").agg(
        F.count(F.lit(1)).alias("postings"),
        *[total(F.when(F.col("txn_type") == t, F.col("signed"))).alias(f"net_{t.lower()}") for t in TXN_TYPES],
        total(F.col("signed")).alias("net"),
    )


def posting_balance_reconciliation(snapshots: DataFrame, nets: DataFrame) -> DataFrame:
    """Per loan and reporting date: net postings since the previous date against the change of the reported balance.

    ``nets`` comes from :func:`posting_nets`. A loan without a row on a date
    has balance 0 there; an unreadable balance is NULL, and so are the change
    and the gap. Each balance is kept once and finds the one before it through
    a window per loan, which the calendar bounds.
    """
    loads = snapshots.select("loan_id", "mis_date_d", "etl_ts", read_money_if_exact("du_no_cuoi_ky").alias("exact"), read_money_double("du_no_cuoi_ky").alias("value"))
    latest = loads.groupBy("loan_id", "mis_date_d").agg(F.max_by("exact", "etl_ts").alias("exact"), F.max_by("value", "etl_ts").alias("value"))
    names = [f"net_{t.lower()}" for t in TXN_TYPES] + ["net"]
    balances = latest.select("loan_id", "mis_date_d", F.struct("exact", "value").alias("balance"))
    rows = balances.unionByName(nets.select("loan_id", "mis_date_d", F.struct(*names).alias("nets")), allowMissingColumns=True)
    dated = rows.join(F.broadcast(reporting_calendar(snapshots)), "mis_date_d")

    # On a date a loan has its postings, which have no balance and so sort first, its balance, or both.
    by_loan = Window.partitionBy("loan_id").orderBy("mis_date_d", F.col("balance").asc_nulls_first())
    reported = F.col("balance").isNotNull()
    earlier = by_loan.rowsBetween(Window.unboundedPreceding, -1)
    known = dated.withColumns({
        "last_balance": F.last("balance", ignorenulls=True).over(earlier),
        "last_reported": F.last(F.when(reported, F.col("mis_date_d")), ignorenulls=True).over(earlier),
        "nets": F.coalesce("nets", F.when(F.lag("mis_date_d").over(by_loan) == F.col("mis_date_d"), F.lag("nets").over(by_loan))),
        "following": F.lead("mis_date_d").over(by_loan),
    })

    def period(end: str, start: str, nets: Column, opening: Column, closing: Column) -> Column:
        return F.struct(F.col(end).alias("mis_date_d"), F.col(start).alias("prev_date"), nets.alias("nets"), opening.alias("opening"), closing.alias("closing"))

    zero = F.lit(0).cast(MONEY_TYPE)
    no_postings, no_balance = F.struct(*[zero.alias(n) for n in names]), F.struct(zero.alias("exact"), F.lit(0.0).alias("value"))
    opening = F.when(F.col("last_reported") == F.col("prev_date"), F.col("last_balance"))
    own = period("mis_date_d", "prev_date", F.coalesce("nets", no_postings), F.coalesce(opening, no_balance), F.coalesce("balance", no_balance))
    is_own = F.col("prev_date").isNotNull() & ~F.col("following").eqNullSafe(F.col("mis_date_d"))
    # A loan with neither balance nor postings on the next date still closes there, at 0.
    left = period("next_date", "mis_date_d", no_postings, F.col("balance"), no_balance)
    has_left = reported & F.col("next_date").isNotNull() & ~F.col("following").eqNullSafe(F.col("next_date"))
    periods = known.select("loan_id", F.explode(F.array(F.when(is_own, own), F.when(has_left, left))).alias("period"))
    found = periods.where(F.col("period").isNotNull()).select("loan_id", "period.*")

    exact, prev_exact, balance, prev_balance, net = (F.col(c) for c in ("closing.exact", "opening.exact", "closing.value", "opening.value", "nets.net"))
    change = difference(exact, prev_exact, balance, prev_balance)
    gap = F.coalesce((exact - prev_exact - net).cast("double"), change - net.cast("double"))
    return found.select("loan_id", "mis_date_d", "prev_date", *[F.col(f"nets.{n}").cast("double").alias(n) for n in names], prev_balance.alias("prev_balance"), balance.alias("balance"), change.alias("balance_change"), gap.alias("gap"))


def postings_outside_periods(nets: DataFrame) -> DataFrame:
    """How many postings, of how many loans, fall outside every period."""
    outside = nets.where(F.col("mis_date_d").isNull())
    return outside.agg(F.coalesce(F.sum("postings"), F.lit(0)).alias("postings"), F.count(F.lit(1)).alias("loans"))


def posting_balance_reconciliation_job(spark: SparkSession, tables_dir: str, zone: str = BANK_ZONE, report_path: str | None = None) -> DataFrame:
    """Reconcile all loans; how many postings fall outside every period is written to ``report_path`` (default: the shared work folder)."""
    snapshots = read_table(spark, tables_dir, "loan_snapshots")
    nets = checkpointed(posting_nets(read_table(spark, tables_dir, "loan_postings"), read_table(spark, tables_dir, "posting_types"), snapshots, zone))
    write_report(postings_outside_periods(nets), "postings_outside_periods", report_path)
    return posting_balance_reconciliation(snapshots, nets)


POSTING_BALANCE_RECONCILIATION_SQL = f"""
WITH cal AS (SELECT mis_date_d, lag(mis_date_d) OVER (ORDER BY mis_date_d) AS prev_date FROM (SELECT DISTINCT mis_date_d FROM loan_snapshots)),
b AS (SELECT loan_id, mis_date_d, {money('du_no_cuoi_ky')} AS bal FROM loan_snapshots
      QUALIFY row_number() OVER (PARTITION BY loan_id, mis_date_d ORDER BY etl_ts DESC) = 1),
p AS (SELECT DISTINCT posting_id, loan_id, txn_type, amount, CAST(timezone('Asia/Saigon', event_ts) AS DATE) AS d FROM loan_postings),
s AS (SELECT p.loan_id, c.mis_date_d, p.txn_type, COALESCE(CAST(p.amount AS DECIMAL(38,6)) * t.balance_sign, 0) AS v
      FROM p JOIN cal c ON p.d > c.prev_date AND p.d <= c.mis_date_d LEFT JOIN posting_types t ON t.txn_type = p.txn_type),
n AS (SELECT loan_id, mis_date_d, {', '.join(f"COALESCE(sum(v) FILTER (WHERE txn_type = '{t}'), 0) AS net_{t.lower()}" for t in TXN_TYPES)}, sum(v) AS net
      FROM s GROUP BY 1, 2),
k AS (SELECT loan_id, mis_date_d FROM b UNION SELECT b.loan_id, c.mis_date_d FROM b JOIN cal c ON c.prev_date = b.mis_date_d UNION SELECT loan_id, mis_date_d FROM n),
j AS (SELECT k.loan_id, k.mis_date_d, c.prev_date, {', '.join(f"COALESCE(n.net_{t.lower()}, 0) AS net_{t.lower()}" for t in TXN_TYPES)}, COALESCE(n.net, 0) AS net,
             CASE WHEN o.loan_id IS NULL THEN 0 ELSE o.bal END AS prev_balance, CASE WHEN b.loan_id IS NULL THEN 0 ELSE b.bal END AS balance
      FROM k JOIN cal c ON c.mis_date_d = k.mis_date_d AND c.prev_date IS NOT NULL
      LEFT JOIN n ON n.loan_id = k.loan_id AND n.mis_date_d = k.mis_date_d
      LEFT JOIN b ON b.loan_id = k.loan_id AND b.mis_date_d = k.mis_date_d
      LEFT JOIN b o ON o.loan_id = k.loan_id AND o.mis_date_d = c.prev_date)
SELECT *, balance - prev_balance AS balance_change, balance - prev_balance - net AS gap FROM j
"""


def loan_arrears(schedules: DataFrame, postings: DataFrame, day: dt.date | str = dt.date(2021, 8, 31), zone: str = BANK_ZONE, from_key: int = FROM_KEY) -> DataFrame:
    """Overdue amount and days past due of each loan with instalments that have fallen due before ``day``.

    The latest schedule captured up to ``day`` counts, with its instalments due
    after the capture. Repayments since the capture settle the oldest of them
    first: the oldest unpaid one is the first at which the running sum exceeds
    what was paid. Repayments are added up per loan and day before they meet
    the schedules, so a loan with very many postings is one row a day there.
    """
    on = F.lit(as_date(day))
    known = schedules.where(F.col("mis_date") <= int(as_date(day).strftime("%Y%m%d")))
    captured = F.to_date(F.col("mis_date").cast("string"), "yyyyMMdd")
    zero = F.lit(0).cast(MONEY_TYPE)
    instalments = schedule_instalments(known, from_key)[0].withColumn("captured", captured).where((F.col("due_date") > F.col("captured")) & (F.col("due_date") < on))
    due = instalments.groupBy("id", "captured", "due_date").agg(F.coalesce(F.sum("amount"), zero).cast(MONEY_TYPE).alias("amount"))

    repaid = with_business_date(postings.where(F.col("txn_type") == "REPAY"), zone).where(F.col("business_date") <= on)
    repaid = repaid.groupBy("posting_id", "loan_id", "business_date").agg(F.max("amount").alias("amount"))
    daily = repaid.groupBy(F.col("loan_id").cast("string").alias("id"), "business_date").agg(F.sum(exact_amount("amount")).cast(MONEY_TYPE).alias("amount"))
    paid = due.select("id", "captured").distinct().join(daily, "id").where(F.col("business_date") > F.col("captured")).groupBy("id").agg(F.sum("amount").cast(MONEY_TYPE).alias("paid"))

    # A loan has at most one row per due date here, so the window is bounded by the calendar.
    running = F.sum("amount").over(Window.partitionBy("id").orderBy("due_date"))
    settled = due.join(paid, "id", "left").withColumns({"paid": F.coalesce("paid", zero), "running": running})
    totals = settled.groupBy("id", "paid").agg(F.sum("amount").cast(MONEY_TYPE).alias("due"), F.min(F.when(F.col("running") > F.col("paid"), F.col("due_date"))).alias("unpaid"))
    is_overdue = F.col("due") > F.col("paid")
    return totals.select(
        "id",
        F.col("due").cast("double").alias("due"),
        F.col("paid").cast("double").alias("paid"),
        F.greatest(F.col("due") - F.col("paid"), F.lit(0)).cast("double").alias("overdue"),
        F.when(is_overdue, F.col("unpaid")).alias("oldest_unpaid"),
        F.when(is_overdue, F.datediff(on, "unpaid")).otherwise(0).alias("days_past_due"),
    )


def loan_arrears_job(spark: SparkSession, tables_dir: str, day: dt.date | str = dt.date(2021, 8, 31), zone: str = BANK_ZONE) -> DataFrame:
    return loan_arrears(read_table(spark, tables_dir, "repayment_schedules"), read_table(spark, tables_dir, "loan_postings"), day, zone)


LOAN_ARREARS_SQL = f"""
WITH i AS (SELECT id, due_date, COALESCE(amount, 0) AS amount, CAST(strptime(CAST(mis_date AS VARCHAR), '%Y%m%d') AS DATE) AS captured
           FROM ({_REFRESH_SQL.replace("mis_date >= 20210701", "mis_date BETWEEN 20210701 AND 20210831")})),
d AS (SELECT *, sum(amount) OVER (PARTITION BY id ORDER BY due_date) AS running FROM i WHERE due_date > captured AND due_date < DATE '2021-08-31'),
p AS (SELECT DISTINCT posting_id, CAST(loan_id AS VARCHAR) AS id, CAST(amount AS DECIMAL(38,6)) AS amount, CAST(timezone('Asia/Saigon', event_ts) AS DATE) AS day
      FROM loan_postings WHERE txn_type = 'REPAY'),
s AS (SELECT c.id, COALESCE(sum(p.amount), 0) AS paid FROM (SELECT DISTINCT id, captured FROM d) c
      LEFT JOIN p ON p.id = c.id AND p.day > c.captured AND p.day <= DATE '2021-08-31' GROUP BY 1),
t AS (SELECT d.id, sum(amount) AS due, any_value(paid) AS paid, min(due_date) FILTER (WHERE running > paid) AS unpaid FROM d JOIN s ON s.id = d.id GROUP BY 1)
SELECT id, due, paid, greatest(due - paid, 0) AS overdue, CASE WHEN due > paid THEN unpaid END AS oldest_unpaid,
       CASE WHEN due > paid THEN DATE '2021-08-31' - unpaid ELSE 0 END AS days_past_due FROM t
"""
