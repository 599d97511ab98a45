"""Calendar spines: days and months a row's date range touches, and day ranges.

Reversed ranges give no rows (never a count-down). Spines are generated inside
each row with ``sequence``, so they spread with the input partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import yyyymm


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(start: Column | str, end: Column | str) -> Column:
    """Array of every day from start to end inclusive; empty when reversed, NULL with a NULL end."""
    s, e = _col(start), _col(end)
    return F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).when(s > e, F.array().cast("array<date>"))


def months_between_inclusive(start: Column | str, end: Column | str) -> Column:
    """Array of the first days of every month the range touches; empty when reversed."""
    s, e = _col(start), _col(end)
    ms, me = F.trunc(s, "month"), F.trunc(e, "month")
    return F.when(s <= e, F.sequence(ms, me, F.expr("INTERVAL 1 MONTH"))).when(s > e, F.array().cast("array<date>"))


def date_spine(
    df: DataFrame,
    start_col: str,
    end_col: str,
    window_start: dt.date | None = None,
    window_end: dt.date | None = None,
    keep: tuple[str, ...] = (),
    day_col: str = "day",
) -> DataFrame:
    """One row per input row and day of its range clipped to the window, both ends included."""
    s = F.col(start_col) if window_start is None else F.greatest(F.col(start_col), F.lit(window_start))
    e = F.col(end_col) if window_end is None else F.least(F.col(end_col), F.lit(window_end))
    return df.select(*keep, F.explode(days_between(s, e)).alias(day_col))


def month_spine(df: DataFrame, start_col: str, end_col: str, keep: tuple[str, ...] = (), month_col: str = "month") -> DataFrame:
    """One row per input row and month (``yyyyMM`` text) its range touches."""
    return df.select(*keep, F.explode(months_between_inclusive(start_col, end_col)).alias("_m")).select(
        *keep, yyyymm(F.col("_m")).alias(month_col)
    )


def day_range(spark: SparkSession, start: dt.date, end: dt.date, day_col: str = "day") -> DataFrame:
    """Every calendar day from ``start`` to ``end`` inclusive; no rows when reversed."""
    n = (end - start).days + 1
    return spark.range(max(n, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(day_col))
