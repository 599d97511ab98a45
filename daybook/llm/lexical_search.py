"""Ranked search: the best documents for each item, by the terms they share.

Documents are first reduced to the terms that any item has. Those with the
same terms, as often, and the same length norm score alike for every item.
They form a class that is scored once, and only the classes that reach a
ranking are turned back into documents, in the order of their ids.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from daybook.llm.tables import documents
from daybook.llm.words import as_bytes
from daybook.sources.store import checkpointed
from daybook.sources.tables import read_table

# Letters and digits of ASCII, in lower case, and all other characters; the rest separates terms.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
_LAST_ID = (1 << 63) - 1


def terms(text: bytes) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII; only A to Z become lower case."""
    return text.translate(_TERM_BYTES).split()


def item_blocks(items: DataFrame, id_col: str, text_col: str, max_terms: int) -> Iterator[dict[object, set[bytes]]]:
    """Terms of the items, in blocks of about ``max_terms`` terms, so that any number of items can be searched."""
    block, size = {}, 0
    rows = items.select(id_col, text_col).orderBy(id_col).toLocalIterator()
    for item, group in groupby(rows, itemgetter(0)):
        found = {t for row in group for t in terms((row[1] or "").encode())}
        if size and size + len(found) > max_terms:
            yield block
            block, size = {}, 0
        if found:
            block[item], size = found, size + len(found)
    if block:
        yield block


def term_bags(text: Column | str, vocabulary: dict[bytes, int]) -> Column:
    """Number of terms of each text, and a bag: the numbers of its terms in ``vocabulary``, ascending, followed by how often each occurs."""

    def of(texts: pa.Array) -> pa.Array:
        sizes, bags = [], []
        for text in as_bytes(texts):
            found = terms(text)
            counts = Counter(found)
            bag = sorted((vocabulary[t], n) for t, n in counts.items() if t in vocabulary)
            sizes.append(len(found))
            bags.append(np.array(bag, np.uint32).reshape(-1, 2).T.tobytes())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], ["n", "bag"])

    return arrow_udf(of, "struct<n:bigint,bag:binary>")(text)


def _opened(bag: bytes) -> np.ndarray:
    """Term numbers and counts as two rows."""
    return np.frombuffer(bag, np.uint32).reshape(2, -1).astype(np.int64)


def _documents_with(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(size, np.int64)
    for batch in batches:
        if found := [_opened(b)[0] for b in batch.column(0).to_pylist()]:
            counts += np.bincount(np.concatenate(found), minlength=size)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["term", "docs"])


def term_weight(total: int, docs: int) -> int:
    """Weight of a term that ``docs`` of ``total`` documents have."""
    return math.floor(1000 * math.log((2 * total + 2) / (2 * docs + 1)))


def _best_classes(batches: Iterator[pa.RecordBatch], items: list[np.ndarray], weights: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """The ``most`` best classes for each item among a task's classes: item, score, first (smallest document id), class."""
    best, least = np.empty((4, 0), np.int64), np.ones(len(items), np.int64)
    rows = max(1, min(1024, (1 << 22) // len(weights)))

    def pruned(found: np.ndarray) -> np.ndarray:
        found = found[:, np.lexsort((found[3], found[2], -found[1], found[0]))]
        starts = np.searchsorted(found[0], np.arange(len(items)))
        found = found[:, np.arange(found.shape[1]) - starts[found[0]] < most]
        full = np.flatnonzero(np.bincount(found[0], minlength=len(items)) == most)
        least[full] = found[1, np.searchsorted(found[0], full, "right") - 1]
        return found

    for batch in batches:
        number, norm, bags, first = (batch.column(k) for k in range(4))
        number, norm, first, bags = np.asarray(number), np.asarray(norm), np.asarray(first), bags.to_pylist()
        for at in range(0, len(bags), rows):
            opened = [_opened(b) for b in bags[at : at + rows]]
            term, count = np.concatenate(opened, axis=1)
            row = np.repeat(np.arange(len(opened)), [o.shape[1] for o in opened])
            # One row per term, so that an item's score is a sum of whole rows.
            value = np.zeros((len(weights), len(opened)), np.int64)
            value[term, row] = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * norm[at + row]))
            score = np.stack([value[wanted].sum(axis=0) for wanted in items])
            item, row = np.nonzero(score >= least[:, None])
            best = np.concatenate([best, [item, score[item, row], first[at + row], number[at + row]]], axis=1)
            if best.shape[1] > 4 * most * len(items):
                best = pruned(best)
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in pruned(best)], ["item", "score", "first", "class"])


def _ranked(rows: DataFrame, by: str, order: list[Column], most: int) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= most)


def _search_block(docs: DataFrame, items: dict[object, set[bytes]], item_type: str, id_col: str, text_col: str, most: int) -> DataFrame:
    vocabulary = {t: k for k, t in enumerate(sorted(set().union(*items.values())))}
    wanted = [np.array(sorted(vocabulary[t] for t in found)) for found in items.values()]
    bags = checkpointed(docs.select(F.col(id_col).alias("doc"), term_bags(text_col, vocabulary).alias("b")).select("doc", "b.n", "b.bag"))
    total, length = bags.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    some = bags.where(F.octet_length("bag") > 0)
    with_term = some.select("bag").mapInArrow(lambda batches: _documents_with(batches, len(vocabulary)), "term bigint, docs bigint").groupBy("term").agg(F.sum("docs").alias("docs")).collect()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, count in with_term:
        weights[term] = term_weight(total, count)

    normed = some.select("doc", "bag", (50 + F.expr(f"(50 * n * {total}L) div {max(length or 0, 1)}L")).alias("norm"))
    # Grouping compares the whole bags, not just their hashes.
    classes = normed.groupBy("norm", "bag").agg(F.coalesce(F.min("doc"), F.lit(_LAST_ID)).alias("first"))
    classes = checkpointed(classes.select(F.monotonically_increasing_id().alias("class"), "norm", "bag", "first"))
    scored = classes.mapInArrow(lambda batches: _best_classes(batches, wanted, weights, most), "item bigint, score bigint, first bigint, class bigint")
    best = checkpointed(_ranked(scored, "item", [F.desc("score"), F.col("first"), F.col("class")], most).select("item", "score", "class"))
    # A class fills at most one ranking, so its first documents are enough.
    chosen = classes.join(best.select("class").distinct(), "class").select("class", "norm", "bag")
    members = _ranked(normed.join(chosen, ["norm", "bag"]).select("class", "doc"), "class", [F.col("doc").asc_nulls_last()], most).select("class", "doc")
    found = _ranked(best.join(members, "class"), "item", [F.desc("score"), F.col("doc").asc_nulls_last()], most)
    names = docs.sparkSession.createDataFrame(list(enumerate(items)), f"item bigint, item_id {item_type}")
    return found.join(F.broadcast(names), "item").select("item_id", F.col("rank").cast("int").alias("rank"), F.col("doc").alias(id_col), "score")


def ranked_search(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", most: int = 50, max_terms: int = 100_000) -> DataFrame:
    """The ``most`` best documents for every item: item_id, rank (from 1), doc_id, score.

    A document scores for each of an item's terms that it has: more for rare
    terms, for terms it repeats, and if it is short. Of equal scores the
    smaller id goes first. Null texts have no terms; items and documents
    without a common term give no row. Rows that repeat an item's id count as
    one item with the terms of all. Rows that repeat a document's id are ranked
    each, and those without an id go last among equals. Other columns are
    ignored.
    """
    item_type = items.schema[item_id_col].dataType.simpleString()
    found = [_search_block(docs, block, item_type, id_col, text_col, most) for block in item_blocks(items, item_id_col, item_text_col, max_terms)]
    id_type = docs.schema[id_col].dataType.simpleString()
    none = docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, `{id_col}` {id_type}, score bigint")
    return reduce(DataFrame.unionByName, found, none).withColumnRenamed("item_id", item_id_col)


def benchmark_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return ranked_search(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


BENCHMARK_SEARCH_SQL = r"""
WITH d AS (SELECT doc_id, regexp_extract_all(translate(COALESCE(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                  '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS found FROM documents),
i AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
s AS (SELECT count(*) FILTER (WHERE len(found) > 0) AS total, sum(len(found))::BIGINT AS length FROM d),
t AS (SELECT doc_id, len(found)::BIGINT AS n, unnest(found) AS term FROM d),
c AS (SELECT doc_id, n, term, count(*) AS tf FROM t WHERE term IN (SELECT term FROM i) GROUP BY ALL),
w AS (SELECT term, floor(1000 * ln((2 * total + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS weight FROM c, s GROUP BY term, total),
r AS (SELECT item_id, doc_id, sum(weight * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * total) // length))))::BIGINT AS score
      FROM c JOIN w USING (term) JOIN i USING (term), s GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM r WHERE score > 0 QUALIFY rank <= 50
"""
