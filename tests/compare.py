"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, float(f"{v:.9g}"))
    if isinstance(v, Decimal):
        return (1, float(f"{float(v):.9g}"))
    if isinstance(v, bool):
        return (2, v)
    if isinstance(v, int):
        return (1, float(f"{v:.9g}")) if abs(v) > 2**53 else (1, v)
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    return (4, str(v))


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def canon(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, con, sql: str, close: float = 1e-9) -> int:
    """Compare the multisets of rows; doubles compare with a relative tolerance."""
    left = rows_of_spark(spark_df)
    right = con.execute(sql).fetchall()
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    a, b = canon(left), canon(right)
    for x, y in zip(a, b):
        assert len(x) == len(y), f"width differs: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u[1], float) and isinstance(v[1], float):
                assert math.isclose(u[1], v[1], rel_tol=close, abs_tol=1e-6), f"{x} != {y}"
            else:
                assert u == v, f"{x} != {y}"
    return len(left)
