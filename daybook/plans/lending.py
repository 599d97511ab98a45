"""Loan-book extracts and balances: year-to-date extract, daily clean-up,
branch and area balances, balance distributions and the in-scope history.

Balances are exact: readable balance text is summed as ``decimal(38,6)``
(map-side partial sums, then one shuffle on the group keys) and only the final
total becomes a double.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.money import MONEY_TYPE, exact_total, read_money, read_money_double
from daybook.operators.columns import select_cols
from daybook.operators.filters import (
    LOAN_SCOPE,
    ScopePeriod,
    as_date,
    code_between,
    effective_dated_filter,
    in_scope,
    snapshot_filter,
    ytd_with_opening,
)
from daybook.operators.stats import density_histogram, group_sum, normal_overlay
from daybook.plans.sql import IN_SCOPE, money
from daybook.sources.store import landed, write_report
from daybook.sources.tables import read_table

DEFAULT_RUN_DATE = dt.date(2021, 7, 31)
SECTOR_LO, SECTOR_HI = 1000, 1999

# Column names the daily clean-up gives the snapshot columns it keeps.
CLEAN_COLUMNS = {"ma_cn_pgd": "branch_code", "ma_kh": "cus_id", "du_no_cuoi_ky": "eop", "t24_loan_code": "product_code"}


# ---------------------------------------------------------------- extracts


def loan_ytd_extract(snapshots: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE, rules: tuple[ScopePeriod, ...] = LOAN_SCOPE) -> DataFrame:
    """In-scope rows from 1 January of the run year plus the previous year-end, columns unchanged."""
    return effective_dated_filter(ytd_with_opening(snapshots, run_date), rules)


def loan_ytd_extract_job(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    return loan_ytd_extract(read_table(spark, tables_dir, "loan_snapshots"), run_date)


LOAN_YTD_EXTRACT_SQL = f"""
SELECT * FROM loan_snapshots
WHERE mis_date_d >= DATE '2020-12-31' AND {IN_SCOPE}
"""


def loan_daily_clean(snapshots: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """One day's in-scope rows as ``branch_code, cus_id, eop, product_code``; eop read as a number."""
    day = snapshots.where(F.col("mis_date_d") == F.lit(as_date(run_date)))
    kept = day.where(code_between("sector_id", SECTOR_LO, SECTOR_HI))
    return clean_columns(kept)


def clean_columns(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename the kept snapshot columns to the report names and read the balance as a number."""
    out = select_cols(rows, {**{k: k for k in keep}, **CLEAN_COLUMNS})
    return out.withColumn("eop", read_money_double("eop"))


def loan_daily_clean_with_counts(snapshots: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE) -> tuple[DataFrame, Observation, Observation]:
    """The daily clean-up plus two observations filled when the result runs.

    ``read`` holds ``rows`` (rows of the day); ``kept`` holds ``rows`` (rows
    kept) and ``unreadable_eop`` (kept rows whose balance is unreadable).
    Observations ride along the one job that computes the result.
    """
    read_obs, kept_obs = Observation("read"), Observation("kept")
    day = snapshots.where(F.col("mis_date_d") == F.lit(as_date(run_date))).observe(read_obs, F.count(F.lit(1)).alias("rows"))
    kept = clean_columns(day.where(code_between("sector_id", SECTOR_LO, SECTOR_HI)))
    kept = kept.observe(kept_obs, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("eop").isNull()).alias("unreadable_eop"))
    return kept, read_obs, kept_obs


def loan_daily_clean_job(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE, report_path: str | None = None) -> DataFrame:
    """The day's clean rows; the counts of rows read, kept and unreadable are taken while they are written, and reported beside them."""
    rows, read, kept = loan_daily_clean_with_counts(read_table(spark, tables_dir, "loan_snapshots"), run_date)
    clean = landed(rows, "daily-clean")
    counts = {"rows_read": read.get["rows"], "rows_kept": kept.get["rows"], "unreadable_eop": kept.get["unreadable_eop"]}
    write_report(spark.range(0, 1, 1, 1).select(*[F.lit(n).cast("bigint").alias(c) for c, n in counts.items()]), "daily-clean-counts", report_path)
    return clean


LOAN_DAILY_CLEAN_SQL = f"""
SELECT ma_cn_pgd AS branch_code, ma_kh AS cus_id, CAST({money('du_no_cuoi_ky')} AS DOUBLE) AS eop,
       t24_loan_code AS product_code
FROM loan_snapshots
WHERE mis_date_d = DATE '2021-07-31' AND sector_id BETWEEN 1000 AND 1999
"""


# ---------------------------------------------------------------- balances


def branch_ytd_balance(snapshots: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Each branch's in-scope balance on every reporting date of the run year, with the opening snapshot."""
    rows = loan_ytd_extract(snapshots.select("mis_date_d", "sector_id", "t24_loan_code", "ma_cn_pgd", "du_no_cuoi_ky"), run_date)
    totals = group_sum(
        rows.select(F.col("mis_date_d").alias("snapshot_date"), F.col("ma_cn_pgd").alias("branch_code"), read_money("du_no_cuoi_ky").alias("v")),
        ["snapshot_date", "branch_code"],
        "v",
        "eop",
    )
    return totals.withColumn("eop", F.col("eop").cast("double"))


def branch_ytd_balance_job(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    return branch_ytd_balance(read_table(spark, tables_dir, "loan_snapshots"), run_date)


BRANCH_YTD_BALANCE_SQL = f"""
SELECT mis_date_d AS snapshot_date, ma_cn_pgd AS branch_code,
       CAST(COALESCE(SUM({money('du_no_cuoi_ky')}), 0) AS DOUBLE) AS eop
FROM loan_snapshots
WHERE mis_date_d >= DATE '2020-12-31' AND {IN_SCOPE} AND ma_cn_pgd IS NOT NULL
GROUP BY 1, 2
"""


def area_balance_ytd(snapshots: DataFrame, branches: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """In-scope year-to-date balance and distinct loans per business area and reporting date.

    Branches roll up to areas by exact branch code; rows with a NULL or
    unknown branch form the NULL area. The branch table is a dimension: the
    planner broadcasts it when its size is under the broadcast threshold and
    falls back to a sort-merge join otherwise.
    """
    rows = loan_ytd_extract(snapshots.select("loan_id", "mis_date_d", "sector_id", "t24_loan_code", "ma_cn_pgd", "du_no_cuoi_ky"), run_date)
    areas = branches.select("ma_cn_pgd", "area_code").where(F.col("ma_cn_pgd").isNotNull())
    joined = rows.join(areas, "ma_cn_pgd", "left")
    return joined.groupBy(F.col("mis_date_d").alias("snapshot_date"), "area_code").agg(
        exact_total(read_money("du_no_cuoi_ky")).alias("eop"),
        F.count_distinct("loan_id").alias("loans"),
    )


def area_balance_ytd_job(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    return area_balance_ytd(read_table(spark, tables_dir, "loan_snapshots"), read_table(spark, tables_dir, "branch_areas"), run_date)


AREA_BALANCE_YTD_SQL = f"""
SELECT s.mis_date_d AS snapshot_date, b.area_code,
       CAST(COALESCE(SUM({money('s.du_no_cuoi_ky')}), 0) AS DOUBLE) AS eop,
       COUNT(DISTINCT s.loan_id) AS loans
FROM loan_snapshots s LEFT JOIN branch_areas b ON s.ma_cn_pgd = b.ma_cn_pgd
WHERE s.mis_date_d >= DATE '2020-12-31' AND {IN_SCOPE.replace('mis_date_d', 's.mis_date_d').replace('sector_id', 's.sector_id').replace('t24_loan_code', 's.t24_loan_code')}
GROUP BY 1, 2
"""


def month_end_branch_balance(snapshots: DataFrame) -> DataFrame:
    """Balance and distinct loans per branch over month-end reporting dates."""
    rows = snapshots.where(
        (F.col("mis_date_d") == F.last_day("mis_date_d")) & code_between("sector_id", SECTOR_LO, SECTOR_HI) & F.col("ma_cn_pgd").isNotNull()
    )
    return rows.groupBy(F.col("mis_date_d").alias("month_end"), F.col("ma_cn_pgd").alias("branch_code")).agg(
        exact_total(read_money("du_no_cuoi_ky")).alias("eop"),
        F.count_distinct("loan_id").alias("loans"),
    )


def month_end_branch_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_end_branch_balance(read_table(spark, tables_dir, "loan_snapshots"))


MONTH_END_BRANCH_BALANCE_SQL = f"""
SELECT mis_date_d AS month_end, ma_cn_pgd AS branch_code,
       CAST(COALESCE(SUM({money('du_no_cuoi_ky')}), 0) AS DOUBLE) AS eop, COUNT(DISTINCT loan_id) AS loans
FROM loan_snapshots
WHERE mis_date_d = last_day(mis_date_d) AND sector_id BETWEEN 1000 AND 1999 AND ma_cn_pgd IS NOT NULL
GROUP BY 1, 2
"""


def scope_balance_history(snapshots: DataFrame, rules: tuple[ScopePeriod, ...] = LOAN_SCOPE) -> DataFrame:
    """Per reporting date: in- and out-of-scope rows, distinct in-scope loans and in-scope balance."""
    scoped = snapshots.select("loan_id", "mis_date_d", "du_no_cuoi_ky", in_scope(rules).alias("_in"))
    return scoped.groupBy("mis_date_d").agg(
        F.count_if(F.col("_in")).alias("in_scope_rows"),
        F.count_if(~F.col("_in")).alias("out_scope_rows"),
        F.count_distinct(F.when(F.col("_in"), F.col("loan_id"))).alias("loans"),
        exact_total(F.when(F.col("_in"), read_money("du_no_cuoi_ky"))).alias("eop"),
    )


def scope_balance_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope_balance_history(read_table(spark, tables_dir, "loan_snapshots"))


SCOPE_BALANCE_HISTORY_SQL = f"""
SELECT mis_date_d,
       COUNT(*) FILTER (WHERE {IN_SCOPE}) AS in_scope_rows,
       COUNT(*) FILTER (WHERE NOT {IN_SCOPE}) AS out_scope_rows,
       COUNT(DISTINCT CASE WHEN {IN_SCOPE} THEN loan_id END) AS loans,
       CAST(COALESCE(SUM(CASE WHEN {IN_SCOPE} THEN {money('du_no_cuoi_ky')} END), 0) AS DOUBLE) AS eop
FROM loan_snapshots GROUP BY 1
"""


def branch_balance_change(snapshots: DataFrame) -> DataFrame:
    """Each branch's in-scope total against the previous reporting date of the table.

    Totals per (date, branch) are one map-side combined aggregation. Each
    total then emits two events: its value as ``eop`` on its own date, and as
    ``prev_eop`` on the next reporting date of the table (from the small
    reporting-date calendar, joined by broadcast). One more aggregation sums
    the events, so the totals are computed once and no join pairs them.
    """
    totals = group_sum(
        snapshots.where(code_between("sector_id", SECTOR_LO, SECTOR_HI)).select(
            "mis_date_d", F.col("ma_cn_pgd").alias("branch_code"), read_money("du_no_cuoi_ky").alias("v")
        ),
        ["mis_date_d", "branch_code"],
        "v",
        "eop",
    )
    dates = snapshots.select("mis_date_d").where(F.col("mis_date_d").isNotNull()).distinct()
    order = Window.orderBy("mis_date_d")
    calendar = dates.select("mis_date_d", F.lag("mis_date_d").over(order).alias("prev_date"), F.lead("mis_date_d").over(order).alias("next_date"))
    # The calendar holds one row per reporting date, so its broadcast is bounded by the calendar.
    dated = totals.join(F.broadcast(calendar), "mis_date_d")
    zero = F.lit(0).cast(MONEY_TYPE)
    events = F.array(
        F.when(F.col("prev_date").isNotNull(), F.struct(F.col("mis_date_d").alias("d"), F.col("prev_date").alias("p"), F.col("eop").alias("cur"), zero.alias("prev"))),
        F.when(F.col("next_date").isNotNull(), F.struct(F.col("next_date").alias("d"), F.col("mis_date_d").alias("p"), zero.alias("cur"), F.col("eop").alias("prev"))),
    )
    flat = dated.select("branch_code", F.explode(events).alias("e")).where(F.col("e").isNotNull()).select("branch_code", "e.*")
    summed = flat.groupBy("d", "branch_code", "p").agg(F.sum("cur").alias("cur"), F.sum("prev").alias("prev"))
    return summed.select(
        F.col("d").alias("mis_date_d"),
        "branch_code",
        F.col("p").alias("prev_date"),
        F.col("cur").cast("double").alias("eop"),
        F.col("prev").cast("double").alias("prev_eop"),
        (F.col("cur") - F.col("prev")).cast("double").alias("change"),
    )


def branch_balance_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return branch_balance_change(read_table(spark, tables_dir, "loan_snapshots"))


BRANCH_BALANCE_CHANGE_SQL = f"""
WITH totals AS (
  SELECT mis_date_d, ma_cn_pgd AS branch_code, COALESCE(SUM({money('du_no_cuoi_ky')}), 0) AS eop
  FROM loan_snapshots WHERE sector_id BETWEEN 1000 AND 1999 AND ma_cn_pgd IS NOT NULL GROUP BY 1, 2),
cal AS (
  SELECT mis_date_d, lag(mis_date_d) OVER (ORDER BY mis_date_d) AS prev_date
  FROM (SELECT DISTINCT mis_date_d FROM loan_snapshots WHERE mis_date_d IS NOT NULL)),
pairs AS (
  SELECT c.mis_date_d, c.prev_date, t.branch_code FROM cal c JOIN totals t ON t.mis_date_d = c.mis_date_d WHERE c.prev_date IS NOT NULL
  UNION
  SELECT c.mis_date_d, c.prev_date, t.branch_code FROM cal c JOIN totals t ON t.mis_date_d = c.prev_date WHERE c.prev_date IS NOT NULL)
SELECT p.mis_date_d, p.branch_code, p.prev_date,
       CAST(COALESCE(a.eop, 0) AS DOUBLE) AS eop, CAST(COALESCE(b.eop, 0) AS DOUBLE) AS prev_eop,
       CAST(COALESCE(a.eop, 0) - COALESCE(b.eop, 0) AS DOUBLE) AS change
FROM pairs p
LEFT JOIN totals a ON a.mis_date_d = p.mis_date_d AND a.branch_code = p.branch_code
LEFT JOIN totals b ON b.mis_date_d = p.prev_date AND b.branch_code = p.branch_code
"""


# ---------------------------------------------------------------- distribution


def branch_totals_on(snapshots: DataFrame, day: dt.date | str) -> DataFrame:
    """Per-branch in-scope total of one reporting day (branch as stored, NULL dropped)."""
    rows = snapshot_filter(snapshots.select("mis_date_d", "sector_id", "ma_cn_pgd", "du_no_cuoi_ky"), day, lo=SECTOR_LO, hi=SECTOR_HI)
    return group_sum(rows.select(F.col("ma_cn_pgd").alias("branch_code"), read_money("du_no_cuoi_ky").alias("v")), "branch_code", "v", "total")


def branch_balance_distribution(snapshots: DataFrame, day: dt.date | str = dt.date(2021, 8, 3), bins: int = 50) -> DataFrame:
    """Density histogram of per-branch totals on one reporting day."""
    return density_histogram(branch_totals_on(snapshots, day), "total", bins)


def branch_balance_distribution_job(spark: SparkSession, tables_dir: str, day: dt.date | str = dt.date(2021, 8, 3), bins: int = 50) -> DataFrame:
    return branch_balance_distribution(read_table(spark, tables_dir, "loan_snapshots"), day, bins)


def branch_balance_normal_overlay(
    snapshots: DataFrame, day: dt.date | str = dt.date(2021, 8, 3), bins: int = 50, mu: float | None = None, sigma: float | None = None
) -> DataFrame:
    """The branch-balance histogram with normal densities at both edges of each bin."""
    totals = branch_totals_on(snapshots, day)
    return normal_overlay(density_histogram(totals, "total", bins), totals, "total", mu, sigma)


def normal_overlay_job(spark: SparkSession, tables_dir: str, day: dt.date | str = dt.date(2021, 8, 3), bins: int = 50) -> DataFrame:
    return branch_balance_normal_overlay(read_table(spark, tables_dir, "loan_snapshots"), day, bins)


_BRANCH_TOTALS_0803_SQL = f"""
SELECT ma_cn_pgd, CAST(COALESCE(SUM({money('du_no_cuoi_ky')}), 0) AS DOUBLE) AS x FROM loan_snapshots
WHERE mis_date_d = DATE '2021-08-03' AND sector_id BETWEEN 1000 AND 1999 AND ma_cn_pgd IS NOT NULL GROUP BY 1
"""

BRANCH_BALANCE_DISTRIBUTION_SQL = f"""
WITH t AS ({_BRANCH_TOTALS_0803_SQL}),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, count(*) AS n FROM t),
p AS (SELECT lo, n, (hi - lo) / 50.0 AS w FROM s WHERE n > 0),
g AS (SELECT x, least(greatest(CAST(floor((x - (SELECT lo FROM p)) / (SELECT w FROM p)) AS INT), 0), 49) AS g FROM t),
b AS (SELECT CASE WHEN x < (SELECT lo FROM p) + g * (SELECT w FROM p) THEN g - 1
                  WHEN g < 49 AND x >= (SELECT lo FROM p) + (g + 1) * (SELECT w FROM p) THEN g + 1 ELSE g END AS bin FROM g),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY 1)
SELECT CAST(r.i AS INT) AS bin, p.lo + r.i * p.w AS bin_lo, p.lo + (r.i + 1) * p.w AS bin_hi,
       COALESCE(c.cnt, 0) AS count, COALESCE(c.cnt, 0) / (p.n * p.w) AS density
FROM p JOIN range(50) r(i) ON TRUE LEFT JOIN c ON c.bin = r.i
"""

NORMAL_OVERLAY_SQL = f"""
WITH h AS ({BRANCH_BALANCE_DISTRIBUTION_SQL}),
m AS (SELECT avg(x) AS mu, stddev_pop(x) AS sigma FROM ({_BRANCH_TOTALS_0803_SQL}))
SELECT bin, bin_lo, bin_hi, density,
       exp(-0.5 * ((bin_lo - m.mu) / m.sigma) * ((bin_lo - m.mu) / m.sigma)) / (sqrt(2 * pi()) * m.sigma) AS pdf_lo,
       exp(-0.5 * ((bin_hi - m.mu) / m.sigma) * ((bin_hi - m.mu) / m.sigma)) / (sqrt(2 * pi()) * m.sigma) AS pdf_hi
FROM h JOIN m ON TRUE
"""
