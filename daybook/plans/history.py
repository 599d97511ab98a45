"""How each loan developed over the reporting dates: unbroken stretches in
scope, and a log of changed values from which the book of any date can be rebuilt.

Two reporting dates are consecutive if none lies between them, however many
days apart they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.operators.filters import as_date, in_scope
from daybook.plans.snapshots import reporting_calendar, snapshot_dedup_latest_load
from daybook.plans.sql import IN_SCOPE
from daybook.sources.tables import read_table


def scope_periods(snapshots: DataFrame) -> DataFrame:
    """One row per loan and unbroken stretch of reporting dates in scope, with why it ended.

    ``ended_by`` is about the reporting date after the stretch: ``NO_ROW`` if
    the loan is not reported there, ``OUT_OF_SCOPE`` if it is, NULL if there is
    no later date. Loads of one loan and date are reduced map-side; a loan then
    has one row per reporting date, so its window is bounded by the calendar.
    """
    latest = snapshots.select("loan_id", "mis_date_d", "etl_ts", in_scope().alias("scoped")).groupBy("loan_id", "mis_date_d").agg(F.max_by("scoped", "etl_ts").alias("scoped"))
    dated = latest.join(F.broadcast(reporting_calendar(snapshots)), "mis_date_d")
    by_loan = Window.partitionBy("loan_id").orderBy("mis_date_d")
    follows = F.lag("scoped").over(by_loan) & (F.lag("mis_date_d").over(by_loan) == F.col("prev_date"))
    marked = dated.withColumns({"starts": F.col("scoped") & ~F.coalesce(follows, F.lit(False)), "reported": F.coalesce(F.lead("mis_date_d").over(by_loan) == F.col("next_date"), F.lit(False))})
    numbered = marked.withColumn("stretch", F.count_if("starts").over(by_loan)).where("scoped")
    ended_by = F.when(F.col("next_date").isNull(), None).when(F.col("reported"), "OUT_OF_SCOPE").otherwise("NO_ROW")
    return numbered.groupBy("loan_id", "stretch").agg(
        F.min("mis_date_d").alias("first_date"), F.max("mis_date_d").alias("last_date"), F.count(F.lit(1)).cast("int").alias("dates"), F.max_by(ended_by, "mis_date_d").alias("ended_by")
    ).drop("stretch")


def scope_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope_periods(read_table(spark, tables_dir, "loan_snapshots"))


_DATED_SQL = """
cal AS (SELECT mis_date_d, row_number() OVER (ORDER BY mis_date_d) AS k, max(mis_date_d) OVER () AS final FROM (SELECT DISTINCT mis_date_d FROM loan_snapshots)),
l AS (SELECT s.*, k, final FROM loan_snapshots s JOIN cal ON cal.mis_date_d = s.mis_date_d
      QUALIFY row_number() OVER (PARTITION BY loan_id, s.mis_date_d ORDER BY etl_ts DESC) = 1)
"""

SCOPE_PERIODS_SQL = f"""
WITH {_DATED_SQL},
i AS (SELECT loan_id, mis_date_d, k, final, k - row_number() OVER (PARTITION BY loan_id ORDER BY k) AS island FROM l WHERE {IN_SCOPE}),
g AS (SELECT loan_id, min(mis_date_d) AS first_date, max(mis_date_d) AS last_date, CAST(count(*) AS INT) AS dates, max(k) AS k, any_value(final) AS final FROM i GROUP BY loan_id, island)
SELECT g.loan_id, first_date, last_date, dates, CASE WHEN last_date = g.final THEN NULL WHEN l.loan_id IS NULL THEN 'NO_ROW' ELSE 'OUT_OF_SCOPE' END AS ended_by
FROM g LEFT JOIN l ON l.loan_id = g.loan_id AND l.k = g.k + 1
"""

LOGGED = ("sector_id", "ma_cn_pgd", "ma_kh", "t24_loan_code", "du_no_cuoi_ky", "ngay_vay", "ngay_dao_han")


def snapshot_change_log(snapshots: DataFrame) -> DataFrame:
    """Every change of a loan's values from one reporting date to the next: loan_id, mis_date_d, column_name, change, old_value, new_value.

    A loan that was not reported on the date before gives a ``NEW`` row for
    each column, one that is no longer reported a ``GONE`` row for each, and
    otherwise each column that differs gives a ``CHANGED`` row. Values are
    compared and kept as text, as stored. Each snapshot row finds its
    neighbours through one window per loan; no two large tables are joined.
    """
    dated = snapshots.where(F.col("mis_date_d").isNotNull()).select("loan_id", "mis_date_d", "etl_ts", *LOGGED)
    by_loan = Window.partitionBy("loan_id").orderBy("mis_date_d")
    # Rows are shuffled to the window as they are stored; the calendar and the text of the values are added after it.
    beside = snapshot_dedup_latest_load(dated).drop("etl_ts").withColumns({
        "date_before": F.lag("mis_date_d").over(by_loan),
        "date_after": F.lead("mis_date_d").over(by_loan),
        **{f"{c}_before": F.lag(c).over(by_loan) for c in LOGGED},
    })
    known = beside.join(F.broadcast(reporting_calendar(snapshots)), "mis_date_d")
    stayed = F.coalesce(F.col("date_before") == F.col("prev_date"), F.lit(False))
    leaves = F.col("next_date").isNotNull() & ~F.col("date_after").eqNullSafe(F.col("next_date"))

    def entry(day: str, column: str, change: Column, old: Column, new: Column) -> Column:
        return F.struct(F.col(day).alias("mis_date_d"), F.lit(column).alias("column_name"), change.alias("change"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value"))

    def own(c: str) -> Column:
        old, new = F.col(f"{c}_before"), F.col(c)
        return F.when(~stayed | ~old.eqNullSafe(new), entry("mis_date_d", c, F.when(stayed, "CHANGED").otherwise("NEW"), F.when(stayed, old), new))

    gone = [F.when(leaves, entry("next_date", c, F.lit("GONE"), F.col(c), F.lit(None))) for c in LOGGED]
    entries = known.select("loan_id", F.explode(F.array(*map(own, LOGGED), *gone)).alias("entry"))
    return entries.where(F.col("entry").isNotNull()).select("loan_id", "entry.*")


def book_on(log: DataFrame, day: dt.date | str) -> DataFrame:
    """The loans and values of a reporting date, rebuilt from the change log up to it: loan_id and the logged columns as text."""
    until = log.where(F.col("mis_date_d") <= F.lit(as_date(day)))
    last = lambda column, value: F.max_by(value, F.when(F.col("column_name") == column, F.col("mis_date_d")))
    rebuilt = until.groupBy("loan_id").agg(*[last(c, F.col("new_value")).alias(c) for c in LOGGED], F.max_by("change", "mis_date_d").alias("_change"))
    return rebuilt.where(F.col("_change") != "GONE").drop("_change")


def snapshot_change_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_change_log(read_table(spark, tables_dir, "loan_snapshots"))


SNAPSHOT_CHANGE_LOG_SQL = f"""
WITH {_DATED_SQL},
v AS (SELECT * FROM (SELECT loan_id, k, {', '.join(f"CAST({c} AS VARCHAR) AS {c}" for c in LOGGED)} FROM l)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(LOGGED)}))),
j AS (SELECT COALESCE(n.loan_id, o.loan_id) AS loan_id, COALESCE(n.k, o.k + 1) AS k, COALESCE(n.column_name, o.column_name) AS column_name,
             CASE WHEN o.loan_id IS NULL THEN 'NEW' WHEN n.loan_id IS NULL THEN 'GONE' ELSE 'CHANGED' END AS change, o.value AS old_value, n.value AS new_value
      FROM v n FULL JOIN v o ON o.loan_id = n.loan_id AND o.column_name = n.column_name AND o.k = n.k - 1)
SELECT loan_id, mis_date_d, column_name, change, old_value, new_value FROM j JOIN cal ON cal.k = j.k
WHERE change <> 'CHANGED' OR old_value IS DISTINCT FROM new_value
"""
