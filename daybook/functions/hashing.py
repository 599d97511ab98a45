"""Repeatable, partition-independent hashing for keyed sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_key_hash(seed: int | str, key: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 text ``'<seed>:<key>'``, the key in decimal."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def unit_interval_from_hash(h: Column) -> Column:
    """The first 8 hex digits of a hash as an unsigned integer divided by 2**32, in [0, 1)."""
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
