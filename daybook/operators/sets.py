"""Row set operators: literal rows, empty clones and schema-checked unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def add_rows(df: DataFrame, rows: Sequence[tuple]) -> DataFrame:
    """Append positional tuples typed by the table's own schema, keeping duplicates.

    A tuple of the wrong length or a value that does not fit its column raises.
    """
    rows = list(rows)
    if not rows:
        return df
    width = len(df.columns)
    for row in rows:
        if len(row) != width:
            raise ValueError(f"row {row!r} has {len(row)} values; the table has {width} columns")
    extra = df.sparkSession.createDataFrame(rows, schema=df.schema, verifySchema=True)
    return df.unionByName(extra)


def add_row(df: DataFrame, row: tuple) -> DataFrame:
    return add_rows(df, [row])


def empty_clone(df: DataFrame) -> DataFrame:
    """Same columns and types, no rows; planned as an empty local relation."""
    return df.limit(0)


def _type_map(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def expect_schema(df: DataFrame, schema: StructType | DataFrame | Iterable[str]) -> bool:
    """Whether ``df`` has exactly the expected columns.

    Against a schema or a table, names and types are compared; against a list
    of names, names only. Case matters; order and nullability do not.
    """
    if isinstance(schema, DataFrame):
        schema = schema.schema
    if isinstance(schema, StructType):
        return _type_map(df.schema) == _type_map(schema)
    if isinstance(schema, (list, tuple, set, frozenset)):
        return set(df.columns) == set(schema)
    raise TypeError(f"cannot compare a schema with {type(schema).__name__}")


def missing_columns(df: DataFrame, required: DataFrame | Sequence[str]) -> list[str]:
    """Required names that ``df`` has no column for, each once and in order; a table stands for its column names."""
    if isinstance(required, DataFrame):
        required = required.columns
    elif isinstance(required, str) or not isinstance(required, Sequence) or not all(isinstance(c, str) for c in required):
        raise TypeError("required columns are given as a list of names or a table")
    return [c for c in dict.fromkeys(required) if c not in df.columns]


def checked_union(base: DataFrame, incoming: DataFrame, allow_missing: bool = True) -> tuple[DataFrame, list[str]]:
    """Append ``incoming`` to ``base`` by column name after checking the schemas.

    Returns the union and the base columns the incoming rows lack (in the
    base's order). A shared column with another type, an extra incoming column,
    or a missing column with ``allow_missing=False`` raises ``ValueError``.
    """
    base_types = _type_map(base.schema)
    in_types = _type_map(incoming.schema)
    mismatched = [c for c in base.columns if c in in_types and in_types[c] != base_types[c]]
    if mismatched:
        detail = ", ".join(f"{c}: {base_types[c]} vs {in_types[c]}" for c in mismatched)
        raise ValueError(f"column types differ: {detail}")
    extra = [c for c in incoming.columns if c not in base_types]
    if extra:
        raise ValueError(f"incoming rows have columns the base lacks: {extra}")
    missing = missing_columns(incoming, base)
    if missing and not allow_missing:
        raise ValueError(f"incoming rows lack columns: {missing}")
    return base.unionByName(incoming, allowMissingColumns=True), missing
