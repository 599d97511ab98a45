"""Calendar expressions on ``DateType`` and timestamp columns.

All period bounds work on dates, never on formatted text, so they do not
depend on the session time zone. Conversions from instants take the zone as an
explicit argument and go through ``TIMESTAMP_NTZ`` wall-clock values, which are
also independent of the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
BASIC_DATE_PATTERN = r"^[0-9]{8}\z"
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
INTEGER_TEXT_PATTERN = r"\A[+-]?[0-9]+\z"

# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC, widened by two days
# so any zone offset still lands inside before the year check.
_MIN_EPOCH_SECONDS = -62135596800 - 2 * 86400
_MAX_EPOCH_SECONDS = 253402300799 + 2 * 86400
_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(d: Column | str) -> Column:
    """Monday on or before the date."""
    return F.trunc(_col(d), "week")


def week_end(d: Column | str) -> Column:
    """Sunday on or after the date."""
    return F.date_add(week_start(d), 6)


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")


def month_end(d: Column | str) -> Column:
    return F.last_day(_col(d))


def prev_month_start(d: Column | str) -> Column:
    return F.add_months(month_start(d), -1)


def prev_month_end(d: Column | str) -> Column:
    return F.date_sub(month_start(d), 1)


def year_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "year")


def last_year_end(d: Column | str) -> Column:
    """31 December of the previous year."""
    return F.date_sub(year_start(d), 1)


def shift_date(d: Column | str, months: int = 0, days: int = 0) -> Column:
    """Move by calendar months first (clamped to the month's end), then by days."""
    return F.date_add(F.add_months(_col(d), int(months)), int(days))


def yyyymm(d: Column | str) -> Column:
    """Month of a date as six-character text ``yyyyMM``."""
    col = _col(d)
    return F.when(col.isNotNull(), F.format_string("%04d%02d", F.year(col), F.month(col)))


def parse_date_text(c: Column | str, strict: bool = True, name: str | None = None) -> Column:
    """Date from text written ``yyyy-MM-dd`` or ``yyyyMMdd``, zero-padded and a real day.

    NULL stays NULL. Other text raises when ``strict``, else gives NULL.
    """
    col = _col(c)
    parsed = F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd")).when(
        col.rlike(BASIC_DATE_PATTERN), F.try_to_date(col, "yyyyMMdd")
    )
    if not strict:
        return parsed
    label = name or (c if isinstance(c, str) else "date")
    return F.when(col.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"invalid date text in column {label}: '"), col, F.lit("'")))
    )


def to_date_any(c: Column | str, data_type: str, strict: bool = True) -> Column:
    """Normalise a date held as text, a ``yyyyMMdd`` integer, a date or a timestamp into a date.

    ``data_type`` is the column's Spark type name (as in ``DataFrame.dtypes``).
    Text and integers follow :func:`parse_date_text`; timestamps keep their
    calendar date (wall clock for ``TIMESTAMP_NTZ``).
    """
    col = _col(c)
    if data_type == "date":
        return col
    if data_type in ("timestamp", "timestamp_ntz"):
        return F.to_date(col)
    if data_type in ("int", "bigint", "smallint", "tinyint"):
        return parse_date_text(col.cast("string"), strict=strict, name=c if isinstance(c, str) else None)
    if data_type == "string":
        return parse_date_text(col, strict=strict, name=c if isinstance(c, str) else None)
    raise TypeError(f"cannot read a date from a {data_type} column")


def parse_timestamp_text(c: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` from text ``yyyy-MM-dd HH:mm:ss`` naming a real date and time, else NULL."""
    col = _col(c)
    day = F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd")
    offset = F.make_dt_interval(
        F.lit(0),
        F.substring(col, 12, 2).cast("int"),
        F.substring(col, 15, 2).cast("int"),
        F.substring(col, 18, 2).cast("decimal(18,6)"),
    )
    return F.when(col.rlike(ISO_TIMESTAMP_PATTERN) & day.isNotNull(), day.cast("timestamp_ntz") + offset)


def instant_to_local(ts: Column | str, zone: str) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` in ``zone`` of an instant (``TIMESTAMP``) column."""
    col = _col(ts)
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(col), F.expr(_NTZ_EPOCH))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def business_date(ts: Column | str, zone: str) -> Column:
    """Calendar date of an instant read as wall-clock time in ``zone``."""
    return F.to_date(instant_to_local(ts, zone))


def epoch_seconds_to_local(c: Column | str, zone: str) -> Column:
    """Whole epoch seconds held as text (spaces ignored) or as an integer, to wall-clock time in ``zone``.

    NULL, empty or non-integer text and values whose local year falls outside
    1 to 9999 give NULL. Every value is read as seconds, whatever its length.
    """
    text = F.trim(_col(c).cast("string"))
    secs = F.when(text.rlike(INTEGER_TEXT_PATTERN), text.try_cast("bigint"))
    in_range = secs.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    utc_wall = F.timestamp_add("SECOND", F.when(in_range, secs), F.expr(_NTZ_EPOCH))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return F.when(F.year(local).between(1, 9999), local)
