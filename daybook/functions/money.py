"""Reading money held as text.

Balances arrive from the warehouse as varchar: padded, in scientific notation,
digit-grouped, empty or ``N/A``. A balance is *readable* when, after removing
surrounding spaces, it is a plain or scientific decimal number. Readable values
are summed as ``decimal(38,6)`` so totals are exact, and only the
final figure is turned into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain or scientific decimal: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A decimal whose digits are all zero, with any exponent: the value is 0.
ZERO_TEXT_PATTERN = r"^[+-]?(0+(\.0*)?|\.0+)([eE][+-]?[0-9]+)?\z"

# Exact money type: 32 integer digits and parts of a cent.
MONEY_TYPE = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    """True when the space-trimmed text is a plain or scientific decimal; NULL stays NULL."""
    return F.trim(_col(c)).rlike(DECIMAL_TEXT_PATTERN)


def read_money(c: Column | str) -> Column:
    """Space-trimmed text read as exact money, NULL when it is not a decimal number.

    Values round half up to six decimals. A value beyond 32 integer digits
    fails the job, since a total without it would be wrong. Zero written with
    a large exponent (``0E100``) is 0, which a plain decimal cast would reject.
    """
    text = F.trim(_col(c))
    zero = F.when(text.rlike(ZERO_TEXT_PATTERN), F.lit(0).cast(MONEY_TYPE))
    too_large = F.raise_error(F.concat(F.lit("amount beyond 32 integer digits: "), text)).cast(MONEY_TYPE)
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), F.coalesce(text.try_cast(MONEY_TYPE), zero, too_large))


def read_money_if_exact(c: Column | str) -> Column:
    """As :func:`read_money`, but NULL also for a value beyond 32 integer digits, which only a double can hold."""
    text = F.trim(_col(c))
    zero = F.when(text.rlike(ZERO_TEXT_PATTERN), F.lit(0).cast(MONEY_TYPE))
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), F.coalesce(text.try_cast(MONEY_TYPE), zero))


def difference(exact: Column, less_exact: Column, value: Column, less: Column) -> Column:
    """``value - less`` as a double, from the exact amounts where both exist."""
    return F.coalesce((exact - less_exact).cast("double"), value - less)


def exact_amount(c: Column | str) -> Column:
    """An amount held as a double, as exact money; NaN counts as NULL."""
    return F.when(~F.isnan(_col(c)), _col(c).cast(MONEY_TYPE))


def read_money_double(c: Column | str) -> Column:
    """Space-trimmed text read as a double of any size, NULL when it is not a decimal number."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("double"))


def exact_total(value: Column) -> Column:
    """Aggregate: exact sum of money values as a double, 0 when there is none."""
    return F.coalesce(F.sum(value), F.lit(0).cast(MONEY_TYPE)).cast("double")
