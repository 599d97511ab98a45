"""Helpers shared by the corpus operators: reading tables and telling rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, tables_dir, "documents")


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called that (in any letter case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def id_text_key(id_col: str, text_col: str) -> list[Column]:
    """Two columns, never null, that tell rows apart by id and text."""
    return [F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.xxhash64(F.col(id_col).isNull(), F.coalesce(F.col(text_col), F.lit("")))]


def keep_matching(docs: DataFrame, kept: DataFrame, id_col: str, text_col: str, once: bool = False) -> DataFrame:
    """Rows of ``docs`` whose id and text are among the rows of ``kept``.

    ``kept`` holds the two columns of :func:`id_text_key`. With ``once``, rows
    that repeat an id and text are reduced to one of them.
    """
    first, second = unused(docs, "row_id"), unused(docs, "row_hash")
    a, b = id_text_key(id_col, text_col)
    wanted = kept.toDF(first, second)
    found = docs.withColumns({first: a, second: b}).join(wanted, [first, second], "left_semi")
    if once:
        found = found.dropDuplicates([first, second])
    return found.select(*[F.col(f"`{c}`") for c in docs.columns])
