"""Row filters for snapshot tables: code ranges, effective-dated scope rules,
year-to-date windows, ``yyyyMMdd`` keys and run windows.

Every filter is a Column predicate on the stored columns, so it reaches the
Parquet scan as a pushed filter (and prunes date partitions when the store is
partitioned by the reporting date).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def as_date(value: dt.date | str) -> dt.date:
    """A ``datetime.date`` from a date, a datetime, or text ``yyyy-MM-dd`` / ``yyyyMMdd``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value)
    fmt = "%Y%m%d" if len(text) == 8 and text.isdigit() else "%Y-%m-%d"
    return dt.datetime.strptime(text, fmt).date()


def code_between(col: str, lo: int, hi: int) -> Column:
    """Inclusive code range; NULL never matches (a NULL predicate drops the row).

    Kept as a plain range so the Parquet scan receives it as pushed filters.
    """
    return F.col(col).between(lo, hi)


def snapshot_filter(df: DataFrame, day: dt.date | str, code_col: str = "sector_id", lo: int = 1000, hi: int = 1999, date_col: str = "mis_date_d") -> DataFrame:
    """Rows of one reporting date whose code lies in an inclusive range."""
    return df.where((F.col(date_col) == F.lit(as_date(day))) & code_between(code_col, lo, hi))


@dataclass(frozen=True)
class ScopePeriod:
    """A scope rule in force from ``start`` (inclusive) to ``end`` (exclusive); ``None`` is open."""

    start: dt.date | None
    end: dt.date | None
    sector_ranges: tuple[tuple[int, int], ...]
    sector_products: tuple[tuple[int, str], ...] = ()

    def predicate(self, date_col: str, sector_col: str, product_col: str) -> Column:
        d = F.col(date_col)
        parts = [F.col(sector_col).between(lo, hi) for lo, hi in self.sector_ranges]
        parts += [(F.col(sector_col) == F.lit(sector)) & (F.col(product_col) == F.lit(product)) for sector, product in self.sector_products]
        rule = parts[0] if parts else F.lit(False)
        for p in parts[1:]:
            rule = rule | p
        if self.start is not None:
            rule = (d >= F.lit(self.start)) & rule
        if self.end is not None:
            rule = (d < F.lit(self.end)) & rule
        return rule


# The loan-book scope: before 2021-01-01 sectors 1000-1013, or sector 1014 with
# the unsecured credit-card product; from 2021-01-01 sectors 1000-1999.
LOAN_SCOPE: tuple[ScopePeriod, ...] = (
    ScopePeriod(None, dt.date(2021, 1, 1), ((1000, 1013),), ((1014, "CARD-UNSEC"),)),
    ScopePeriod(dt.date(2021, 1, 1), None, ((1000, 1999),)),
)


def scope_predicate(
    rules: Sequence[ScopePeriod] = LOAN_SCOPE,
    date_col: str = "mis_date_d",
    sector_col: str = "sector_id",
    product_col: str = "t24_loan_code",
) -> Column:
    """The OR of the rules' predicates: TRUE, FALSE or NULL; as a filter it reaches the scan."""
    pred = None
    for rule in rules:
        p = rule.predicate(date_col, sector_col, product_col)
        pred = p if pred is None else (pred | p)
    return pred if pred is not None else F.lit(False)


def in_scope(
    rules: Sequence[ScopePeriod] = LOAN_SCOPE,
    date_col: str = "mis_date_d",
    sector_col: str = "sector_id",
    product_col: str = "t24_loan_code",
) -> Column:
    """True when the rule in force on the row's own date keeps it, else false (NULLs never match)."""
    return F.coalesce(scope_predicate(rules, date_col, sector_col, product_col), F.lit(False))


def effective_dated_filter(df: DataFrame, rules: Sequence[ScopePeriod] = LOAN_SCOPE, date_col: str = "mis_date_d") -> DataFrame:
    return df.where(scope_predicate(rules, date_col=date_col))


def ytd_with_opening(df: DataFrame, run_date: dt.date | str, date_col: str = "mis_date_d", through: dt.date | str | None = None) -> DataFrame:
    """Rows from 1 January of ``run_date``'s year on, plus 31 December before it.

    There is no upper bound unless ``through`` is given. Both bounds are
    literals, so the filter is a single range on the date column.
    """
    opening = dt.date(as_date(run_date).year - 1, 12, 31)
    pred = F.col(date_col) >= F.lit(opening)
    if through is not None:
        pred = pred & (F.col(date_col) <= F.lit(as_date(through)))
    return df.where(pred)


def date_key_filter(df: DataFrame, col: str, from_key: int | str | dt.date) -> DataFrame:
    """Lower bound on a ``yyyyMMdd`` integer key; the bound is converted, never the column."""
    if isinstance(from_key, dt.date):
        from_key = int(from_key.strftime("%Y%m%d"))
    return df.where(F.col(col) >= F.lit(int(from_key)))


RUN_MODES = ("daily", "monthly", "full_scan")


@dataclass(frozen=True)
class RunWindow:
    """What a run covers: a mode and run date, or an explicit date or time range.

    Precedence: explicit times, then explicit dates, then the mode. Date
    ranges are inclusive; time ranges are half-open.
    """

    run_mode: str = "daily"
    run_date: dt.date | str | None = None
    start_date: dt.date | str | None = None
    end_date: dt.date | str | None = None
    start_time: dt.datetime | None = None
    end_time: dt.datetime | None = None

    def validate(self) -> None:
        if self.run_mode not in RUN_MODES:
            raise ValueError(f"unknown run mode: {self.run_mode!r}")
        if (self.start_date is None) != (self.end_date is None):
            raise ValueError("start_date and end_date must be given together")
        if (self.start_time is None) != (self.end_time is None):
            raise ValueError("start_time and end_time must be given together")
        if self.run_mode != "full_scan" and self.run_date is None and self.start_date is None and self.start_time is None:
            raise ValueError(f"run mode {self.run_mode} needs a run date")

    def date_bounds(self) -> tuple[dt.date | None, dt.date | None]:
        """Inclusive reporting-date window; ``(None, None)`` for a full scan."""
        if self.start_date is not None:
            return as_date(self.start_date), as_date(self.end_date)
        if self.run_mode == "full_scan":
            return None, None
        day = as_date(self.run_date)
        if self.run_mode == "daily":
            return day, day
        first = day.replace(day=1)
        nxt = (first + dt.timedelta(days=32)).replace(day=1)
        return first, nxt - dt.timedelta(days=1)


def wall_clock_literal(value: dt.datetime) -> Column:
    """``TIMESTAMP_NTZ`` literal of a naive wall-clock value."""
    return F.expr(f"TIMESTAMP_NTZ'{value.replace(tzinfo=None).isoformat(sep=' ')}'")


def instant_literal(value: dt.datetime) -> Column:
    """``TIMESTAMP`` literal of an instant; a naive value is taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(round(value.timestamp() * 1_000_000)))


def time_range(col: str, start: dt.datetime, end: dt.datetime, wall_clock: bool) -> Column:
    """Half-open ``start <= col < end``; ``wall_clock`` for ``TIMESTAMP_NTZ`` columns."""
    lit = wall_clock_literal if wall_clock else instant_literal
    return (F.col(col) >= lit(start)) & (F.col(col) < lit(end))


def run_window_filter(
    df: DataFrame,
    window: RunWindow,
    date_col: str = "mis_date_d",
    time_col: str = "etl_ts",
) -> DataFrame:
    """Keep the rows a run covers; reversed ranges keep nothing and NULLs never match."""
    window.validate()
    if window.start_time is not None:
        wall_clock = dict(df.dtypes)[time_col] == "timestamp_ntz"
        return df.where(time_range(time_col, window.start_time, window.end_time, wall_clock))
    lo, hi = window.date_bounds()
    if lo is None:
        return df
    return df.where(F.col(date_col).between(F.lit(lo), F.lit(hi)))
