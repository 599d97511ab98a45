"""Multi-value fields held as delimited text, such as repayment schedules."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_literal(c: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter (not a pattern), keeping empty pieces; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.split(col, re.escape(delimiter), -1)


def split_cols(df: DataFrame, cols: Sequence[str], delimiter: str) -> DataFrame:
    """Replace text columns by arrays of their pieces."""
    return df.withColumns({c: split_literal(c, delimiter) for c in cols})


def explode_aligned(
    df: DataFrame,
    array_cols: Sequence[str],
    out_cols: Sequence[str],
    keep: Sequence[str] = (),
    pad: bool = False,
    pos_col: str = "seq",
) -> DataFrame:
    """One row per position of parallel arrays, positions counted from 1.

    A NULL array counts as empty. With ``pad`` the shorter arrays are padded
    with NULL; otherwise unequal lengths fail the job. Rows whose arrays are all
    empty give no rows.
    """
    arrays = [F.coalesce(F.col(c), F.array().cast(df.schema[c].dataType)) for c in array_cols]
    zipped = F.arrays_zip(*[a.alias(f"_{i}") for i, a in enumerate(arrays)])
    if not pad and len(arrays) > 1:
        equal = F.lit(True)
        for a in arrays[1:]:
            equal = equal & (F.size(a) == F.size(arrays[0]))
        zipped = F.when(equal, zipped).otherwise(
            F.raise_error(F.lit(f"arrays {list(array_cols)} differ in length")).cast(zipped_type(df, array_cols))
        )
    exploded = df.select(*keep, F.posexplode(zipped).alias("_pos", "_z"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias(pos_col),
        *[F.col(f"_z._{i}").alias(name) for i, name in enumerate(out_cols)],
    )


def zipped_type(df: DataFrame, array_cols: Sequence[str]) -> str:
    fields = ", ".join(f"_{i}: {df.schema[c].dataType.elementType.simpleString()}" for i, c in enumerate(array_cols))
    return f"array<struct<{fields}>>"
