"""Product codes of embedding vectors, by codebooks learned from all of them.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry in its part's codebook. Components are whole numbers with few
distinct values. So for each dimension, the squared differences between its
distinct values and all entries are tabulated once per batch; the distance of
a part is then a sum of looked-up rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from daybook.llm.tables import unused
from daybook.sources.store import checkpointed
from daybook.sources.tables import read_table

# Whole numbers beyond this count as this; squares of up to 2,000 dimensions then fit 64 bits.
LARGEST = 1 << 25


def whole_components(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null for null vectors and those with a null or non-finite component."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    limited = lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), F.floor(x.cast("double") * scale).cast("double")))
    return F.when(vector.isNotNull() & F.forall(vector, finite), F.transform(vector, lambda x: limited(x).cast("int")))


def _matrix(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors as (row, part, position); a last part that is short is filled with zeros."""
    rows = np.asarray(vectors.flatten()).reshape(len(vectors), -1).astype(np.int64)
    return np.pad(rows, ((0, 0), (0, -rows.shape[1] % parts))).reshape(len(rows), parts, -1)


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each part's nearest entry (the lowest, if several are) and the squared distance.

    ``vectors`` is (row, part, position) and ``codebooks`` (part, entry, position).
    """
    count, parts, width = vectors.shape
    codes, errors = np.empty((count, parts), np.int64), np.empty((count, parts), np.int64)
    for part in range(parts):
        distance = np.zeros((count, codebooks.shape[1]), np.int64)
        for position in range(width):
            values, number = np.unique(vectors[:, part, position], return_inverse=True)
            table = (values[:, None] - codebooks[part, :, position]) ** 2
            distance += table[number]
        codes[:, part] = distance.argmin(axis=1)
        errors[:, part] = distance[np.arange(count), codes[:, part]]
    return codes, errors


def _sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number and component sums of the parts nearest to each entry."""
    parts, entries, width = codebooks.shape
    counts, sums = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
    for batch in batches:
        if batch.num_rows:
            vectors = _matrix(batch.column(0), parts)
            at = nearest_entries(vectors, codebooks)[0] + np.arange(parts) * entries
            counts += np.bincount(at.ravel(), minlength=len(counts))
            np.add.at(sums, at.ravel(), vectors.reshape(-1, width))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), *(pa.array(sums[used, k]) for k in range(width))], ["entry", "count", *(f"s{k}" for k in range(width))])


def learn_codebooks(vectors: DataFrame, id_col: str, vector_col: str, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks as (part, entry, position), from all rows of a table of whole-number vectors of one length.

    They start as the parts of the first ``entries`` vectors by id. Each round
    replaces an entry by the mean, rounded down, of the parts nearest to it.
    Only sums for each entry reach the driver.
    """
    first = vectors.orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(entries).select(vector_col).toArrow().column(0).combine_chunks()
    codebooks = np.ascontiguousarray(_matrix(first, parts).transpose(1, 0, 2))
    width = codebooks.shape[2]
    schema = ", ".join(f"{c} bigint" for c in ("entry", "count", *(f"s{k}" for k in range(width))))
    for _ in range(rounds):
        found = vectors.select(vector_col).mapInArrow(lambda batches, now=codebooks: _sums(batches, now), schema)
        total = found.groupBy("entry").agg(F.sum("count"), *[F.sum(F.col(f"s{k}").cast("decimal(38,0)")) for k in range(width)]).collect()
        codebooks = codebooks.copy()
        for entry, count, *sums in total:
            codebooks[entry // codebooks.shape[1], entry % codebooks.shape[1]] = [int(s) // count for s in sums]
    return codebooks


def vector_codes(vectors: Column | str, codebooks: np.ndarray) -> Column:
    """Codes (entry numbers in part order) and total squared distance of each whole-number vector."""

    def of(column: pa.Array) -> pa.Array:
        codes, errors = nearest_entries(_matrix(column, len(codebooks)), codebooks) if len(column) else (np.empty((0, len(codebooks)), np.int64),) * 2
        offsets = pa.array(np.arange(len(column) + 1) * len(codebooks), pa.int32())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(codes.ravel().astype(np.int32))), pa.array(errors.sum(axis=1))], ["codes", "error"])

    return arrow_udf(of, "struct<codes:array<int>,error:bigint>")(vectors)


def compress_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``table`` with the columns codes and error in place of its vectors, and the codebooks.

    Rows without a vector, or with a null or non-finite component, are left
    out, and so are those of another length than the vector with the smallest
    id. Rows that repeat an id are all coded. The new columns get underscores
    at their end where ``table`` has such names. Without any vector, the result
    and the codebooks are empty.
    """
    codes, error = unused(table, "codes"), unused(table, "error")
    whole = table.withColumn(vector_col, whole_components(F.col(f"`{vector_col}`"))).where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0))
    others = [F.col(f"`{c}`") for c in table.columns if c != vector_col]
    first = whole.orderBy(F.col(id_col).asc_nulls_last(), vector_col).select(F.size(vector_col)).first()
    if first is None:
        return whole.select(*others, F.lit(None).cast("array<int>").alias(codes), F.lit(None).cast("bigint").alias(error)), np.empty((parts, 0, 0), np.int64)
    whole = checkpointed(whole.where(F.size(vector_col) == first[0]))
    codebooks = learn_codebooks(whole, id_col, vector_col, parts, entries, rounds)
    found = unused(table, "found")
    coded = whole.withColumn(found, vector_codes(vector_col, codebooks))
    return coded.select(*others, F.col(f"{found}.codes").alias(codes), F.col(f"{found}.error").alias(error)), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compressed_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of all with its label, and the digest of the codebooks."""
    coded, codebooks = compress_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label"))
    coded = checkpointed(coded)
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", code.alias("code"), "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
