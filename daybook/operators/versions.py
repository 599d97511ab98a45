"""Latest version per key, and validity ranges of captured versions.

Keeping the newest row per key is a ``row_number() == 1`` filter over a window
partitioned by the key. Catalyst turns it into a partial ``WindowGroupLimit``
before the shuffle and a final one after it, so a key with very many versions
sends at most one row per map partition across the network.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__daybook_version_rank"


def _names(keys: str | Iterable[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def latest_by(df: DataFrame, keys: str | Iterable[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (a list of sort expressions)."""
    w = Window.partitionBy(*_names(keys)).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def squash(
    df: DataFrame,
    primary_key: str | Iterable[str] = "ID",
    version_col: str = "date",
    keep_version_col: bool = False,
    descending: bool = True,
    tie_breakers: Sequence[Column] = (),
) -> DataFrame:
    """Keep the newest (or oldest) version of every key.

    Ties on the version are settled by ``tie_breakers``; without them the
    choice among tied rows is arbitrary. A NULL version counts as the oldest. When the version column is absent the
    table is returned unchanged. Keys absent from later versions keep their
    last row.
    """
    if version_col not in df.columns:
        return df
    v = F.col(version_col)
    order = [v.desc_nulls_last() if descending else v.asc_nulls_first(), *tie_breakers]
    out = latest_by(df, primary_key, order)
    return out if keep_version_col else out.drop(version_col)


def greatest_first(cols: Iterable[str]) -> list[Column]:
    """Sort expressions preferring the greatest value of each column, NULL lowest."""
    return [F.col(c).desc_nulls_last() for c in cols]


def version_ranges(
    df: DataFrame,
    key: str | Iterable[str],
    valid_from_col: str = "valid_from",
    valid_to_col: str = "valid_to",
    current_col: str = "is_current",
) -> DataFrame:
    """Add ``valid_to`` (the key's next ``valid_from``, exclusive) and ``is_current``.

    Expects at most one row per key and ``valid_from``. The window per key
    holds one row per capture date, so its size is bounded by the calendar,
    not by the data volume.
    """
    w = Window.partitionBy(*_names(key)).orderBy(F.col(valid_from_col))
    nxt = F.lead(F.col(valid_from_col)).over(w)
    return df.withColumn(valid_to_col, nxt).withColumn(current_col, F.col(valid_to_col).isNull())
