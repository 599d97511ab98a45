"""Month-end features per customer for credit scoring, from what was known by then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.dates import business_date
from daybook.functions.money import exact_amount, exact_total, read_money
from daybook.plans.collateral import _NUM, _VALID_JSON, PAYLOAD_SCHEMA, is_json_object
from daybook.plans.sql import money
from daybook.sources.tables import read_table

ZONE = "Asia/Saigon"
# Rows that arrive on a later day than the one after the month-end are not known yet.
KNOWN_DAYS = 2
REPAYMENT_DAYS = 30


def _known(arrived: Column, as_of: str = "as_of") -> Column:
    return arrived < F.date_add(as_of, KNOWN_DAYS)


def month_end_loans(snapshots: DataFrame) -> DataFrame:
    """as_of, loan_id, ma_kh and eop of each loan with a customer, from its latest known load at each month-end."""
    ends = snapshots.withColumnRenamed("mis_date_d", "as_of").where((F.col("as_of") == F.last_day("as_of")) & _known(F.to_date("etl_ts")))
    latest = ends.groupBy("as_of", "loan_id").agg(F.max_by(F.struct(F.trim("ma_kh").alias("ma_kh"), "du_no_cuoi_ky"), "etl_ts").alias("l"))
    return latest.where("l.ma_kh <> ''").select("as_of", "loan_id", "l.ma_kh", read_money("l.du_no_cuoi_ky").alias("eop"))


def month_end_collateral(docs: DataFrame, last: object) -> DataFrame:
    """Collateral value of each loan at each month-end up to ``last``, from the newest known version of every document.

    A version counts at the month-ends from its arrival to that of the next
    one. They are listed per version, so loans are found by equal keys.
    """
    value = F.when(is_json_object(F.col("payload")), F.from_json("payload", PAYLOAD_SCHEMA)["value"])
    versions = docs.select("doc_id", "loan_id", "captured_at", exact_amount(value).alias("value")).dropDuplicates(["doc_id", "captured_at"])
    arrived = business_date("captured_at", ZONE)
    following = F.lead(arrived).over(Window.partitionBy("doc_id").orderBy("captured_at"))
    dated = versions.withColumns({"arrived": arrived, "following": following}).where(F.col("loan_id").isNotNull() & F.col("value").isNotNull())
    first = F.trunc(F.date_sub("arrived", KNOWN_DAYS), "month")
    until = F.least(F.lit(last).cast("date"), "following")
    listed = dated.where(first <= until).withColumn("month", F.explode(F.sequence(first, until, F.expr("interval 1 month")))).withColumn("as_of", F.last_day("month"))
    current = listed.where(_known(F.col("arrived")) & ~F.coalesce(_known(F.col("following")), F.lit(False)))
    return current.groupBy("as_of", "loan_id").agg(F.sum("value").alias("collateral"))


def month_end_repayments(postings: DataFrame) -> DataFrame:
    """Repaid amount of each loan in the 30 days that end on each month-end, and the days with a repayment as bits."""
    repaid = postings.where("txn_type = 'REPAY'").dropDuplicates(["posting_id"])
    dated = repaid.select("loan_id", exact_amount("amount").alias("amount"), business_date("event_ts", ZONE).alias("day"), business_date("ingest_ts", ZONE).alias("arrived"))
    # Thirty days reach into two month-ends at most.
    ends = F.array(F.last_day("day"), F.last_day(F.add_months(F.trunc("day", "month"), 1)))
    listed = dated.withColumn("as_of", F.explode(ends)).withColumn("before", F.datediff("as_of", "day"))
    counted = listed.where((F.col("before") < REPAYMENT_DAYS) & _known(F.col("arrived")))
    return counted.groupBy("as_of", "loan_id").agg(F.sum("amount").alias("repaid"), F.bit_or(F.expr("shiftleft(1L, before)")).alias("days"))


def customer_features(snapshots: DataFrame, postings: DataFrame, docs: DataFrame) -> DataFrame:
    """Loans, balance, collateral and repayments of each customer at each month-end, without anything that arrived later.

    Collateral and repayments are reduced to one row per loan and month-end
    before they join, so none is counted twice. Days with a repayment are
    merged as bits, so a customer with very many loans needs no list of them.
    """
    loans = month_end_loans(snapshots)
    last = snapshots.agg(F.max("mis_date_d")).first()[0]
    joined = loans.join(month_end_collateral(docs, last), ["as_of", "loan_id"], "left").join(month_end_repayments(postings), ["as_of", "loan_id"], "left")
    return joined.groupBy("as_of", "ma_kh").agg(
        F.count(F.lit(1)).alias("loans"),
        exact_total(F.col("eop")).alias("eop"),
        exact_total(F.col("collateral")).alias("collateral_value"),
        exact_total(F.col("repaid")).alias("repaid_30d"),
        F.coalesce(F.bit_count(F.bit_or("days")), F.lit(0)).cast("bigint").alias("repay_days"),
    )


def customer_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_features(*[read_table(spark, tables_dir, t) for t in ("loan_snapshots", "loan_postings", "collateral_docs")])


CUSTOMER_FEATURES_SQL = f"""
WITH l AS (SELECT mis_date_d AS as_of, loan_id, trim(ma_kh) AS ma_kh, {money('du_no_cuoi_ky')} AS eop FROM loan_snapshots
           WHERE mis_date_d = last_day(mis_date_d) AND etl_ts < mis_date_d + INTERVAL 2 DAY
           QUALIFY row_number() OVER (PARTITION BY loan_id, mis_date_d ORDER BY etl_ts DESC) = 1),
a AS (SELECT DISTINCT mis_date_d AS as_of FROM loan_snapshots WHERE mis_date_d = last_day(mis_date_d)),
d AS (SELECT as_of, loan_id, payload FROM a JOIN collateral_docs ON timezone('Asia/Saigon', captured_at) < as_of + INTERVAL 2 DAY
      QUALIFY row_number() OVER (PARTITION BY as_of, doc_id ORDER BY captured_at DESC) = 1),
c AS (SELECT as_of, loan_id, sum(CAST({_NUM.format(p='$.value')} AS DECIMAL(38,6))) AS value FROM d WHERE {_VALID_JSON} GROUP BY 1, 2),
p AS (SELECT as_of, loan_id, amount, CAST(timezone('Asia/Saigon', event_ts) AS DATE) AS day
      FROM a JOIN (SELECT DISTINCT * FROM loan_postings WHERE txn_type = 'REPAY') ON timezone('Asia/Saigon', ingest_ts) < as_of + INTERVAL 2 DAY
       AND CAST(timezone('Asia/Saigon', event_ts) AS DATE) BETWEEN as_of - 29 AND as_of),
r AS (SELECT l.as_of, ma_kh, sum(CAST(amount AS DECIMAL(38,6))) AS repaid, count(DISTINCT day) AS days FROM l JOIN p ON p.as_of = l.as_of AND p.loan_id = l.loan_id GROUP BY 1, 2),
t AS (SELECT l.as_of, ma_kh, count(*) AS loans, sum(eop) AS eop, sum(value) AS value FROM l LEFT JOIN c ON c.as_of = l.as_of AND c.loan_id = l.loan_id WHERE ma_kh <> '' GROUP BY 1, 2)
SELECT t.as_of, t.ma_kh, loans, CAST(COALESCE(eop, 0) AS DOUBLE), CAST(COALESCE(value, 0) AS DOUBLE), CAST(COALESCE(repaid, 0) AS DOUBLE), COALESCE(days, 0)
FROM t LEFT JOIN r ON r.as_of = t.as_of AND r.ma_kh = t.ma_kh
"""
