"""Portfolio views built on the latest load of each loan and date: balance by
product group, the branch balance roll-forward between reporting dates, and
exposure by customer type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.money import MONEY_TYPE, exact_total, read_money
from daybook.operators.filters import as_date, code_between, in_scope
from daybook.operators.versions import latest_by
from daybook.plans.customers import newest_first
from daybook.plans.snapshots import reporting_calendar, snapshot_dedup_latest_load
from daybook.plans.sql import IN_SCOPE, money
from daybook.sources.tables import read_table


def product_group_balance(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """In-scope loans and balance per reporting date and product group.

    Each loan counts once per date with its latest load. Products join by the
    exact code; unknown or NULL codes form the NULL group. The product table is
    a dimension joined through the planner's size-checked broadcast.
    """
    latest = snapshot_dedup_latest_load(
        snapshots.select("loan_id", "mis_date_d", "sector_id", "t24_loan_code", "du_no_cuoi_ky", "etl_ts")
    ).where(in_scope())
    groups = products.select("t24_loan_code", "product_group").where(F.col("t24_loan_code").isNotNull())
    joined = latest.join(groups, "t24_loan_code", "left")
    return joined.groupBy("mis_date_d", "product_group").agg(
        F.count(F.lit(1)).alias("loans"), exact_total(read_money("du_no_cuoi_ky")).alias("eop")
    )


def product_group_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_group_balance(read_table(spark, tables_dir, "loan_snapshots"), read_table(spark, tables_dir, "loan_products"))


_LATEST_SQL = """
SELECT * FROM loan_snapshots QUALIFY row_number() OVER (PARTITION BY loan_id, mis_date_d ORDER BY etl_ts DESC) = 1
"""

PRODUCT_GROUP_BALANCE_SQL = f"""
SELECT s.mis_date_d, p.product_group, count(*) AS loans, CAST(COALESCE(sum({money('s.du_no_cuoi_ky')}), 0) AS DOUBLE) AS eop
FROM ({_LATEST_SQL}) s LEFT JOIN loan_products p ON s.t24_loan_code = p.t24_loan_code
WHERE {IN_SCOPE.replace('mis_date_d', 's.mis_date_d').replace('sector_id', 's.sector_id').replace('t24_loan_code', 's.t24_loan_code')}
GROUP BY 1, 2
"""


def branch_rollforward(snapshots: DataFrame) -> DataFrame:
    """How each branch's in-scope balance moved from the previous reporting date.

    Loans count once per date with their latest load (sector 1000-1999, branch
    as stored, NULL branch dropped). For every reporting date ``d`` after the
    first and each branch with loans on ``d`` or on the previous date ``p``:
    ``opening`` and ``closing`` totals, loans and balance that are new at the
    branch on ``d``, loans and balance that left it after ``p``, and the
    change of the loans present at the branch on both dates, so that
    ``opening + new_balance - left_balance + continuing_change = closing``.

    The latest load per (loan, date) is chosen with a partial window group
    limit before its shuffle, so re-loaded copies shrink map-side. The
    remaining rows (at most one per loan and reporting date, so no window
    grows with the data volume) are shuffled on the loan for its previous and
    next rows (``lag``/``lead``); the reporting calendar joins by broadcast.
    Each row then emits a closing event for its own date and an opening event
    for the next reporting date, and one aggregation sums them. No join pairs
    the large sides.
    """
    rows = snapshots.select("loan_id", "mis_date_d", "sector_id", "ma_cn_pgd", "du_no_cuoi_ky", "etl_ts")
    latest = latest_by(rows, ["loan_id", "mis_date_d"], [F.col("etl_ts").desc()]).where(
        code_between("sector_id", 1000, 1999) & F.col("ma_cn_pgd").isNotNull()
    )
    zero = F.lit(0).cast(MONEY_TYPE)
    dated = latest.select(
        "loan_id", "mis_date_d", F.col("ma_cn_pgd").alias("branch"), F.coalesce(read_money("du_no_cuoi_ky"), zero).alias("bal")
    ).join(F.broadcast(reporting_calendar(snapshots)), "mis_date_d")
    per_loan = Window.partitionBy("loan_id").orderBy("mis_date_d")
    c = F.col
    dated = dated.withColumns(
        {
            "_pd": F.lag("mis_date_d").over(per_loan),
            "_pb": F.lag("branch").over(per_loan),
            "_pbal": F.lag("bal").over(per_loan),
            "_nd": F.lead("mis_date_d").over(per_loan),
            "_nb": F.lead("branch").over(per_loan),
        }
    )
    stayed = F.coalesce((c("_pd") == c("prev_date")) & (c("_pb") == c("branch")), F.lit(False))
    stays = F.coalesce((c("_nd") == c("next_date")) & (c("_nb") == c("branch")), F.lit(False))

    def event(day, prev, opening, closing, new_loans, new_bal, left_loans, left_bal, cont):
        return F.struct(
            day.alias("mis_date_d"), prev.alias("prev_date"), opening.alias("opening"), closing.alias("closing"),
            new_loans.alias("new_loans"), new_bal.alias("new_balance"), left_loans.alias("left_loans"),
            left_bal.alias("left_balance"), cont.alias("continuing_change"),
        )

    one, none = F.lit(1), F.lit(0)
    closing_event = event(
        c("mis_date_d"), c("prev_date"), zero, c("bal"),
        F.when(stayed, none).otherwise(one), F.when(stayed, zero).otherwise(c("bal")), none, zero,
        F.when(stayed, c("bal") - c("_pbal")).otherwise(zero),
    )
    opening_event = event(
        c("next_date"), c("mis_date_d"), c("bal"), zero, none, zero,
        F.when(stays, none).otherwise(one), F.when(stays, zero).otherwise(c("bal")), zero,
    )
    events = F.array(F.when(c("prev_date").isNotNull(), closing_event), F.when(c("next_date").isNotNull(), opening_event))
    flat = dated.select("branch", F.explode(events).alias("e")).where(F.col("e").isNotNull()).select(F.col("branch").alias("branch_code"), "e.*")
    out = flat.groupBy("mis_date_d", "branch_code", "prev_date").agg(
        *[F.sum(m).alias(m) for m in ("opening", "new_loans", "new_balance", "left_loans", "left_balance", "continuing_change", "closing")]
    )
    money_cols = {"opening", "new_balance", "left_balance", "continuing_change", "closing"}
    return out.select(
        "mis_date_d", "branch_code", "prev_date",
        *[F.col(m).cast("double" if m in money_cols else "bigint").alias(m) for m in (
            "opening", "new_loans", "new_balance", "left_loans", "left_balance", "continuing_change", "closing"
        )],
    )


def branch_rollforward_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return branch_rollforward(read_table(spark, tables_dir, "loan_snapshots"))


BRANCH_ROLLFORWARD_SQL = f"""
WITH r AS (SELECT loan_id, mis_date_d, ma_cn_pgd AS branch_code, COALESCE({money('du_no_cuoi_ky')}, 0) AS bal
           FROM ({_LATEST_SQL}) WHERE sector_id BETWEEN 1000 AND 1999 AND ma_cn_pgd IS NOT NULL),
cal AS (SELECT * FROM (SELECT mis_date_d, lag(mis_date_d) OVER (ORDER BY mis_date_d) AS prev_date
        FROM (SELECT DISTINCT mis_date_d FROM loan_snapshots WHERE mis_date_d IS NOT NULL)) WHERE prev_date IS NOT NULL),
cur AS (SELECT r.loan_id, r.branch_code, c.mis_date_d, c.prev_date, r.bal FROM r JOIN cal c ON r.mis_date_d = c.mis_date_d),
prv AS (SELECT r.loan_id, r.branch_code, c.mis_date_d, c.prev_date, r.bal AS prev_bal FROM r JOIN cal c ON r.mis_date_d = c.prev_date),
p AS (SELECT COALESCE(cur.loan_id, prv.loan_id) AS loan_id, COALESCE(cur.branch_code, prv.branch_code) AS branch_code,
             COALESCE(cur.mis_date_d, prv.mis_date_d) AS mis_date_d, COALESCE(cur.prev_date, prv.prev_date) AS prev_date, bal, prev_bal
      FROM cur FULL JOIN prv ON cur.loan_id = prv.loan_id AND cur.branch_code = prv.branch_code AND cur.mis_date_d = prv.mis_date_d)
SELECT mis_date_d, branch_code, prev_date,
       CAST(COALESCE(sum(prev_bal), 0) AS DOUBLE) AS opening,
       count(*) FILTER (WHERE prev_bal IS NULL) AS new_loans,
       CAST(COALESCE(sum(bal) FILTER (WHERE prev_bal IS NULL), 0) AS DOUBLE) AS new_balance,
       count(*) FILTER (WHERE bal IS NULL) AS left_loans,
       CAST(COALESCE(sum(prev_bal) FILTER (WHERE bal IS NULL), 0) AS DOUBLE) AS left_balance,
       CAST(COALESCE(sum(bal - prev_bal) FILTER (WHERE bal IS NOT NULL AND prev_bal IS NOT NULL), 0) AS DOUBLE) AS continuing_change,
       CAST(COALESCE(sum(bal), 0) AS DOUBLE) AS closing
FROM p GROUP BY 1, 2, 3
"""


def exposure_by_customer_type(snapshots: DataFrame, customers: DataFrame, day: dt.date | str = dt.date(2021, 8, 31)) -> DataFrame:
    """Customers, loans and in-scope exposure on one day per customer type.

    Loans count once with their latest load of the day (sector 1000-1999). The
    customer is ``ma_kh`` without surrounding spaces on both sides; the type
    comes from the customer's newest capture up to the day, trimmed and
    upper-cased; loans of customers without a capture form the NULL type.
    Both sides are reduced to one row per customer before the join.
    """
    d = as_date(day)
    loans = snapshots.where((F.col("mis_date_d") == F.lit(d)) & code_between("sector_id", 1000, 1999))
    loans = latest_by(loans.select("loan_id", "ma_kh", "du_no_cuoi_ky", "etl_ts"), "loan_id", [F.col("etl_ts").desc()])
    per_customer = (
        loans.select(F.trim("ma_kh").alias("cus"), "loan_id", read_money("du_no_cuoi_ky").alias("v"))
        .where(F.col("cus").isNotNull())
        .groupBy("cus")
        .agg(F.count(F.lit(1)).alias("_loans"), F.coalesce(F.sum("v"), F.lit(0).cast(MONEY_TYPE)).alias("_exp"))
    )
    captures = customers.where(F.col("date") <= F.lit(d.strftime("%Y%m%d"))).withColumn("cus", F.trim("ma_kh"))
    types = latest_by(captures, "cus", newest_first()).select("cus", F.upper(F.trim("cus_type")).alias("cus_type"))
    joined = per_customer.join(types, "cus", "left")
    return joined.groupBy("cus_type").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_loans").cast("bigint").alias("loans"),
        F.sum("_exp").cast("double").alias("exposure"),
    )


def exposure_by_customer_type_job(spark: SparkSession, tables_dir: str, day: dt.date | str = dt.date(2021, 8, 31)) -> DataFrame:
    return exposure_by_customer_type(read_table(spark, tables_dir, "loan_snapshots"), read_table(spark, tables_dir, "customer_versions"), day)


EXPOSURE_BY_CUSTOMER_TYPE_SQL = f"""
WITH l AS (SELECT * FROM loan_snapshots WHERE mis_date_d = DATE '2021-08-31' AND sector_id BETWEEN 1000 AND 1999
           QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY etl_ts DESC) = 1),
pc AS (SELECT trim(ma_kh) AS cus, count(*) AS n, COALESCE(sum({money('du_no_cuoi_ky')}), 0) AS e FROM l WHERE ma_kh IS NOT NULL GROUP BY 1),
t AS (SELECT trim(ma_kh) AS cus, upper(trim(cus_type)) AS cus_type FROM customer_versions WHERE date <= '20210831'
      QUALIFY row_number() OVER (PARTITION BY trim(ma_kh) ORDER BY date DESC, phone DESC NULLS LAST, cus_name DESC NULLS LAST,
        cus_type DESC NULLS LAST, id_number DESC NULLS LAST, ma_cn_pgd DESC NULLS LAST, is_staff DESC NULLS LAST, is_vip DESC NULLS LAST) = 1)
SELECT t.cus_type, count(*) AS customers, CAST(sum(pc.n) AS BIGINT) AS loans, CAST(sum(pc.e) AS DOUBLE) AS exposure
FROM pc LEFT JOIN t ON pc.cus = t.cus GROUP BY 1
"""


def branch_area_history(snapshots: DataFrame, branches: DataFrame) -> DataFrame:
    """In-scope loans and balance per reporting date and business area.

    Each loan counts once per date with its latest load. A branch counts
    towards its area from the day it opened to the day it closed; all other
    rows form the NULL area, so the areas of a date add up to the whole book.
    """
    latest = snapshot_dedup_latest_load(
        snapshots.select("loan_id", "mis_date_d", "sector_id", "t24_loan_code", "ma_cn_pgd", "du_no_cuoi_ky", "etl_ts")
    ).where(in_scope())
    areas = branches.select(F.col("ma_cn_pgd").alias("branch"), "area_code", "opened_on", "closed_on")
    joined = latest.withColumn("branch", F.upper(F.trim("ma_cn_pgd"))).join(areas, "branch", "left")
    day = F.col("mis_date_d")
    is_open = (F.col("opened_on") <= day) & (F.col("closed_on").isNull() | (day <= F.col("closed_on")))
    return joined.groupBy("mis_date_d", F.when(is_open, F.col("area_code")).alias("area_code")).agg(
        F.count(F.lit(1)).alias("loans"), exact_total(read_money("du_no_cuoi_ky")).alias("eop")
    )


def branch_area_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return branch_area_history(read_table(spark, tables_dir, "loan_snapshots"), read_table(spark, tables_dir, "branch_areas"))


BRANCH_AREA_HISTORY_SQL = f"""
WITH latest AS (SELECT * FROM loan_snapshots QUALIFY row_number() OVER (PARTITION BY loan_id, mis_date_d ORDER BY etl_ts DESC) = 1),
book AS (SELECT * FROM latest WHERE {IN_SCOPE})
SELECT s.mis_date_d, b.area_code, count(*) AS loans, CAST(COALESCE(SUM({money('s.du_no_cuoi_ky')}), 0) AS DOUBLE) AS eop
FROM book s LEFT JOIN branch_areas b ON upper(trim(s.ma_cn_pgd, ' ')) = b.ma_cn_pgd
  AND b.opened_on <= s.mis_date_d AND (b.closed_on IS NULL OR s.mis_date_d <= b.closed_on)
GROUP BY 1, 2
"""
