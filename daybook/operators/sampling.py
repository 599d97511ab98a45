"""Sampling and top-n.

Keyed forms hash the seed with a key column (MD5 of ``'<seed>:<key>'``), so the
chosen rows depend on neither partitioning nor run, and any engine with MD5 can
check them. Row-count limits plan as ``TakeOrderedAndProject``: every map task
keeps its own best ``n`` and only those reach the final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.hashing import seeded_key_hash, unit_interval_from_hash


def _check_fraction(p: float) -> None:
    if not 0.0 <= float(p) <= 1.0:
        raise ValueError(f"sample fraction must lie in [0, 1], got {p}")


def _check_size(n: int) -> None:
    if int(n) < 0:
        raise ValueError(f"sample size must not be negative, got {n}")


def sample_fraction(df: DataFrame, p: float, seed: int | None = None) -> DataFrame:
    """Bernoulli sample of rows without replacement (Spark's own generator)."""
    _check_fraction(p)
    return df.sample(withReplacement=False, fraction=float(p), seed=seed)


def sample_fraction_by_key(df: DataFrame, p: float, seed: int, key: str) -> DataFrame:
    """Keep every row of the keys whose hash falls below ``p``: all rows of a sampled key stay together."""
    _check_fraction(p)
    return df.where(unit_interval_from_hash(seeded_key_hash(seed, key)) < F.lit(float(p)))


def sample_exact(df: DataFrame, n: int, seed: int | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows in random order (Spark's own generator)."""
    _check_size(n)
    return df.orderBy(F.rand(seed)).limit(int(n))


def sample_exact_by_key(df: DataFrame, n: int, seed: int, key: str, tie_breakers: Sequence[Column] = ()) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, the smallest keyed hashes first, then ``tie_breakers``."""
    _check_size(n)
    return df.orderBy(seeded_key_hash(seed, key).asc(), *tie_breakers).limit(int(n))


def head(df: DataFrame, n: int = 10, order: Sequence[Column] = ()) -> DataFrame:
    """First ``n`` rows, in ``order`` when given."""
    _check_size(n)
    return (df.orderBy(*order) if order else df).limit(int(n))


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` with their position from 1 in ``rank_col``.

    The limit runs as a per-partition top-n before a final merge of at most
    ``n`` rows per map task; ranking then touches only those ``n`` rows.
    """
    _check_size(n)
    limited = df.orderBy(*order).limit(int(n))
    return limited.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *df.columns)
