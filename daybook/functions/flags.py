"""Flag tokens held as text.

Flags are matched exactly against fixed token lists; Spark's own boolean cast
is not used because it also accepts forms such as ``yes`` or ``tRuE``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text tokens meaning true, and meaning false (NULL also means false).
TRUE_TOKENS = ("True", "TRUE", "true", "1")
FALSE_TOKENS = ("False", "FALSE", "false", "0", "")


def parse_flag(c: Column | str, strict: bool = True, name: str | None = None) -> Column:
    """Boolean from a flag token; invalid tokens raise (strict) or give NULL (lenient)."""
    col = F.col(c) if isinstance(c, str) else c
    label = name or (c if isinstance(c, str) else "flag")
    parsed = F.when(col.isin(*TRUE_TOKENS), F.lit(True)).when(
        col.isNull() | col.isin(*FALSE_TOKENS), F.lit(False)
    )
    if strict:
        return parsed.otherwise(
            F.raise_error(F.concat(F.lit(f"invalid flag token in column {label}: '"), col, F.lit("'")))
        )
    return parsed


def is_flag_token(c: Column | str) -> Column:
    """True when the value is a valid flag token or NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | col.isin(*TRUE_TOKENS, *FALSE_TOKENS)
