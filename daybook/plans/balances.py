"""What reported balances are worth: figures restated after they were
published, average daily balances, and balances far too large for their loan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.money import exact_total, read_money, read_money_double, read_money_if_exact
from daybook.operators.filters import in_scope
from daybook.plans.snapshots import reporting_calendar
from daybook.plans.sql import IN_SCOPE, money
from daybook.sources.tables import read_table

BALANCE = "du_no_cuoi_ky"


def balance_restatement(snapshots: DataFrame, publish_days: int = 2) -> DataFrame:
    """In-scope loans and balance per reporting date and branch, as first published and as known now.

    A date is published at midnight ``publish_days`` days later, from the loads
    that had arrived. A loan that changed its branch since counts under the old
    branch in the published figures and under the new one now. Both states come
    from one reduction to a row per loan and date; no two states are joined.
    """
    row = F.struct(in_scope().alias("scoped"), F.upper(F.trim("ma_cn_pgd")).alias("branch_code"), F.col(BALANCE).alias("balance"))
    in_time = F.when(F.to_date("etl_ts") < F.date_add("mis_date_d", publish_days), F.col("etl_ts"))
    loans = snapshots.groupBy("loan_id", "mis_date_d").agg(F.max_by(row, in_time).alias("published"), F.max_by(row, F.col("etl_ts")).alias("now"))
    states = F.array(*[F.struct(F.lit(state == "published").alias("published"), F.col(state).alias("loan")) for state in ("published", "now")])
    counted = loans.select("mis_date_d", F.explode(states).alias("s")).where("s.loan.scoped").select("mis_date_d", "s.loan.branch_code", "s.published", read_money("s.loan.balance").alias("eop"))
    published, now = F.when(F.col("published"), F.col("eop")), F.when(~F.col("published"), F.col("eop"))
    return counted.groupBy("mis_date_d", "branch_code").agg(
        F.count_if("published").alias("published_loans"),
        F.count_if(~F.col("published")).alias("loans"),
        exact_total(published).alias("published_eop"),
        exact_total(now).alias("eop"),
        exact_total(F.when(F.col("published"), -F.col("eop")).otherwise(F.col("eop"))).alias("change"),
    )


def balance_restatement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balance_restatement(read_table(spark, tables_dir, "loan_snapshots"))


BALANCE_RESTATEMENT_SQL = f"""
WITH s AS (
  SELECT *, TRUE AS published FROM (SELECT * FROM loan_snapshots WHERE etl_ts < mis_date_d + INTERVAL 2 DAY
                                    QUALIFY row_number() OVER (PARTITION BY loan_id, mis_date_d ORDER BY etl_ts DESC) = 1)
  UNION ALL
  SELECT *, FALSE FROM (SELECT * FROM loan_snapshots QUALIFY row_number() OVER (PARTITION BY loan_id, mis_date_d ORDER BY etl_ts DESC) = 1)),
t AS (SELECT mis_date_d, upper(trim(ma_cn_pgd)) AS branch_code, count(*) FILTER (published) AS published_loans, count(*) FILTER (NOT published) AS loans,
             COALESCE(sum({money(BALANCE)}) FILTER (published), 0) AS published_eop, COALESCE(sum({money(BALANCE)}) FILTER (NOT published), 0) AS eop
      FROM s WHERE {IN_SCOPE} GROUP BY 1, 2)
SELECT mis_date_d, branch_code, published_loans, loans, CAST(published_eop AS DOUBLE), CAST(eop AS DOUBLE), CAST(eop - published_eop AS DOUBLE) FROM t
"""


def days_by_month(calendar: DataFrame) -> DataFrame:
    """For each reporting date and month, the ``days`` that the date stands for, and ``month_days``, those that any date stands for.

    A reporting date stands for the days up to the next one, the last for itself.
    """
    until = F.coalesce(F.date_sub("next_date", 1), F.col("mis_date_d"))
    months = F.explode(F.sequence(F.trunc("mis_date_d", "month"), F.col("until"), F.expr("interval 1 month")))
    spread = calendar.select("mis_date_d", until.alias("until")).select("mis_date_d", "until", months.alias("first"))
    days = F.datediff(F.least("until", F.last_day("first")), F.greatest("mis_date_d", "first")) + 1
    counted = spread.select("mis_date_d", F.date_format("first", "yyyyMM").alias("month"), days.alias("days"))
    return counted.withColumn("month_days", F.sum("days").over(Window.partitionBy("month")).cast("int"))


def loan_average_balance(snapshots: DataFrame) -> DataFrame:
    """Average daily balance of each loan and month, over the days whose balance can be read.

    A loan without a row on a reporting date has balance 0 then. Days are never
    listed: each balance is weighted by the days that its date stands for, from
    a calendar whose size depends on the number of dates alone.
    """
    latest = snapshots.groupBy("loan_id", "mis_date_d").agg(F.max_by(BALANCE, "etl_ts").alias("text"))
    valued = latest.select("loan_id", "mis_date_d", read_money_if_exact("text").alias("exact"), read_money_double("text").alias("value"))
    weighted = valued.join(F.broadcast(days_by_month(reporting_calendar(snapshots))), "mis_date_d").withColumn("exact", F.try_multiply("exact", "days"))
    readable = F.col("value").isNotNull()
    # Amounts too large for exact sums are added up as doubles.
    total = F.when(F.count_if(readable & F.col("exact").isNull()) == 0, F.try_sum("exact").cast("double"))
    months = weighted.groupBy("loan_id", "month").agg(
        F.coalesce(F.sum(F.when(~readable, F.col("days"))), F.lit(0)).cast("int").alias("unreadable_days"),
        F.max("month_days").alias("month_days"),
        F.coalesce(total, F.sum(F.col("value") * F.col("days")), F.lit(0.0)).alias("total"),
    )
    days = F.col("month_days") - F.col("unreadable_days")
    return months.select("loan_id", "month", days.alias("days"), "unreadable_days", F.when(days > 0, F.col("total") / days).alias("average_eop"))


def loan_average_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loan_average_balance(read_table(spark, tables_dir, "loan_snapshots"))


LOAN_AVERAGE_BALANCE_SQL = f"""
WITH c AS (SELECT mis_date_d, COALESCE(lead(mis_date_d) OVER (ORDER BY mis_date_d) - 1, mis_date_d) AS until FROM (SELECT DISTINCT mis_date_d FROM loan_snapshots)),
d AS (SELECT mis_date_d, strftime(day, '%Y%m') AS month FROM (SELECT mis_date_d, unnest(generate_series(mis_date_d, until, INTERVAL 1 DAY)) AS day FROM c)),
m AS (SELECT month, count(*) AS month_days FROM d GROUP BY month),
l AS (SELECT loan_id, mis_date_d, {money(BALANCE)} AS eop FROM loan_snapshots QUALIFY row_number() OVER (PARTITION BY loan_id, mis_date_d ORDER BY etl_ts DESC) = 1),
t AS (SELECT loan_id, month, any_value(month_days) AS month_days, count(*) FILTER (eop IS NULL) AS unreadable, COALESCE(sum(eop), 0) AS total
      FROM l JOIN d USING (mis_date_d) JOIN m USING (month) GROUP BY loan_id, month)
SELECT loan_id, month, CAST(month_days - unreadable AS INT), CAST(unreadable AS INT), CASE WHEN month_days > unreadable THEN CAST(total AS DOUBLE) / (month_days - unreadable) END FROM t
"""


def balance_outliers(snapshots: DataFrame, factor: int = 100) -> DataFrame:
    """Balances more than ``factor`` times their loan's usual one, which is the lower median over all reporting dates.

    Unreadable balances and those of 0 or less do not count. Loads of one loan
    and date are reduced map-side first, so a loan's window holds one row per
    reporting date.
    """
    latest = snapshots.groupBy("loan_id", "mis_date_d").agg(F.max_by(BALANCE, "etl_ts").alias("text"))
    valued = latest.select("loan_id", "mis_date_d", read_money_double("text").alias("balance"), read_money_if_exact("text").alias("exact")).where("balance > 0")
    # Amounts that six decimals cannot hold are compared as doubles.
    valued = valued.withColumn("exact", F.when(F.col("exact").cast("double") == F.col("balance"), F.col("exact")))
    by_loan = Window.partitionBy("loan_id")
    ranked = valued.withColumns({"place": F.row_number().over(by_loan.orderBy("balance", "exact")), "dates": F.count(F.lit(1)).over(by_loan)})
    middle = F.when(F.col("place") == F.ceil(F.col("dates") / 2), F.struct("balance", "exact"))
    usual = ranked.withColumn("usual", F.max(middle).over(by_loan))
    far = F.coalesce(F.col("exact") > F.try_multiply("usual.exact", F.lit(factor)), F.col("balance") > F.col("usual.balance") * factor)
    return usual.where(far).select("loan_id", "mis_date_d", "balance", F.col("usual.balance").alias("usual_balance"), (F.col("balance") / F.col("usual.balance")).alias("ratio"))


def balance_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balance_outliers(read_table(spark, tables_dir, "loan_snapshots"))


BALANCE_OUTLIERS_SQL = f"""
WITH l AS (SELECT loan_id, mis_date_d, {money(BALANCE)} AS balance FROM loan_snapshots QUALIFY row_number() OVER (PARTITION BY loan_id, mis_date_d ORDER BY etl_ts DESC) = 1),
u AS (SELECT loan_id, list_sort(list(balance))[(count(*) + 1) // 2] AS usual FROM l WHERE balance > 0 GROUP BY loan_id)
SELECT loan_id, mis_date_d, CAST(balance AS DOUBLE), CAST(usual AS DOUBLE), CAST(balance AS DOUBLE) / CAST(usual AS DOUBLE) FROM l JOIN u USING (loan_id) WHERE balance > 100 * usual
"""
