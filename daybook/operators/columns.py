"""Bulk column operators: select, rename, affix, project, apply and convert.

Every operator emits a single projection, so a chain of column edits stays one
``Project`` node and one codegen span however many columns it touches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.flags import FALSE_TOKENS, TRUE_TOKENS, is_flag_token, parse_flag


def select_cols(df: DataFrame, cols: Iterable[str] | Mapping[str, str]) -> DataFrame:
    """Select a list of columns, or select and rename from a ``{old: new}`` mapping, in the given order."""
    if isinstance(cols, Mapping):
        return df.select(*[F.col(old).alias(new) for old, new in cols.items()])
    return df.select(*list(cols))


def rename_cols(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename some columns at once, keeping the others and the column order.

    Names are matched exactly and unknown names are ignored. Because every
    rename applies at once, swapping two names works. A mapping that gives two
    columns the same name raises ``ValueError``.
    """
    new_names = [mapping.get(name, name) for name in df.columns]
    seen: set[str] = set()
    clashes = sorted({n for n in new_names if n in seen or seen.add(n)})
    if clashes:
        raise ValueError(f"renaming would give duplicate column names: {clashes}")
    if new_names == df.columns:
        return df
    return df.toDF(*new_names)


def affix_cols(
    df: DataFrame,
    prefix: str = "",
    suffix: str = "",
    cols: Iterable[str] | None = None,
    exclude_cols: Iterable[str] | None = None,
) -> DataFrame:
    """Rename chosen columns to ``prefix + name + suffix``.

    ``cols`` empty or ``None`` means every column; names the table lacks are
    skipped, and ``exclude_cols`` are left alone.
    """
    chosen = list(cols) if cols is not None else []
    targets = set(chosen) if chosen else set(df.columns)
    excluded = set(exclude_cols or [])
    mapping = {c: f"{prefix}{c}{suffix}" for c in df.columns if c in targets and c not in excluded}
    return rename_cols(df, mapping)


def common_columns(df: DataFrame, other: DataFrame | Iterable[str], exclude_cols: Iterable[str] | None = None) -> list[str]:
    """Names present in both tables, in ``other``'s order, minus ``exclude_cols``."""
    other_names = other.columns if isinstance(other, DataFrame) else list(other)
    mine = set(df.columns)
    excluded = set(exclude_cols or [])
    return [c for c in other_names if c in mine and c not in excluded]


def select_common(df: DataFrame, other: DataFrame | Iterable[str], exclude_cols: Iterable[str] | None = None) -> DataFrame:
    """Project ``df`` onto the columns it shares with ``other``, in ``other``'s order."""
    return df.select(*common_columns(df, other, exclude_cols))


def apply_cols(df: DataFrame, cols: Iterable[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply a ``Column -> Column`` function to each named column in one projection."""
    names = list(cols)
    if not names:
        return df
    return df.withColumns({c: fn(F.col(c)) for c in names})


def trim_cols(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove leading and trailing space characters (not tabs) from the columns."""
    return apply_cols(df, cols, F.trim)


def upper_cols(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return apply_cols(df, cols, F.upper)


def lower_cols(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return apply_cols(df, cols, F.lower)


def cast_cols(df: DataFrame, cols: Iterable[str], data_type: str, strict: bool = True) -> DataFrame:
    """Cast columns to one type; ``strict=False`` gives NULL where the value does not fit."""
    return apply_cols(df, cols, (lambda c: c.cast(data_type)) if strict else (lambda c: c.try_cast(data_type)))


_SIGNED_DIGITS = r"^[+-]?[0-9]+$"


def _to_bigint_or_fail(c: Column, name: str, is_text: bool) -> Column:
    if is_text:
        text = F.regexp_replace(c, r"^\s+|\s+$", "")
        value = F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("bigint"))
    else:
        value = c.cast("bigint")
    shown = F.coalesce(c.cast("string"), F.lit("NULL"))
    return F.when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit(f"cannot convert column {name} to a 64-bit integer: '"), shown, F.lit("'")))
    )


def convert_to_int(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert columns to ``bigint``, failing the job on a missing or malformed value.

    Text must be an optionally signed run of digits (surrounding white space is
    ignored) inside the 64-bit range; integer columns convert as they are.
    """
    types = dict(df.dtypes)
    return df.withColumns(
        {c: _to_bigint_or_fail(F.col(c), c, types[c] == "string") for c in columns}
    )


def parse_bool_cols(df: DataFrame, cols: Iterable[str], strict: bool = True) -> DataFrame:
    """Turn flag-token columns into booleans; invalid tokens raise (strict) or give NULL."""
    return df.withColumns({c: parse_flag(F.col(c), strict=strict, name=c) for c in cols})


def invalid_flag_tokens(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Quarantine listing: one row per invalid flag value, the input row plus ``column`` and ``token``."""
    names = list(cols)
    problems = F.filter(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("token")) for c in names]),
        lambda s: ~(s["token"].isNull() | s["token"].isin(*TRUE_TOKENS, *FALSE_TOKENS)),
    )
    any_bad = None
    for c in names:
        bad = ~is_flag_token(c)
        any_bad = bad if any_bad is None else (any_bad | bad)
    return (
        df.where(any_bad)
        .select(*df.columns, F.explode(problems).alias("_problem"))
        .select(*df.columns, "_problem.column", "_problem.token")
    )
