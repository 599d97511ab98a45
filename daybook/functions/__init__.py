"""Column expressions shared by the operators and jobs."""

from daybook.functions.money import MONEY_TYPE, exact_total, is_decimal_text, read_money, read_money_double
from daybook.functions.flags import FALSE_TOKENS, TRUE_TOKENS, parse_flag
from daybook.functions.dates import (
    business_date,
    epoch_seconds_to_local,
    instant_to_local,
    last_year_end,
    month_end,
    month_start,
    parse_date_text,
    parse_timestamp_text,
    prev_month_end,
    prev_month_start,
    shift_date,
    to_date_any,
    week_end,
    week_start,
    year_start,
    yyyymm,
)
from daybook.functions.hashing import seeded_key_hash, unit_interval_from_hash

__all__ = [
    "MONEY_TYPE",
    "exact_total",
    "is_decimal_text",
    "read_money",
    "read_money_double",
    "FALSE_TOKENS",
    "TRUE_TOKENS",
    "parse_flag",
    "business_date",
    "epoch_seconds_to_local",
    "instant_to_local",
    "last_year_end",
    "month_end",
    "month_start",
    "parse_date_text",
    "parse_timestamp_text",
    "prev_month_end",
    "prev_month_start",
    "shift_date",
    "to_date_any",
    "week_end",
    "week_start",
    "year_start",
    "yyyymm",
    "seeded_key_hash",
    "unit_interval_from_hash",
]
