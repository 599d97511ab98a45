"""Near duplicates by SimHash: 64-bit fingerprints that differ in a few bits.

Each distinct fingerprint is sent to one cell for every pair of its bit
blocks. With two blocks more than the allowed number of differing bits, any
two fingerprints to be linked agree in at least two whole blocks and so meet
in a cell. There, a binary trie is joined with itself: pairs of nodes are
walked together, and a pair is given up once its known bits differ too much.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from daybook.llm.tables import documents, id_text_key, keep_matching
from daybook.llm.words import as_bytes
from daybook.operators.components import connected_components
from daybook.sources.store import checkpointed

BITS = 64
SEED = 42
# Shingles whose bits are added up at a time, so that memory does not grow with the text.
_BLOCK = 1 << 15


def text_fingerprint(text: bytes, shingle: int) -> int:
    """Majority of each bit over the hashes of all word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) + 1 for w in words], out=starts[1:])
    starts = starts.tolist()
    size = min(shingle, len(words))
    count = len(words) - size + 1
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, count, _BLOCK):
        to = min(at + _BLOCK, count)
        hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts[at:to], starts[at + size : to + size])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprint(text: Column | str, shingle: int = 4) -> Column:
    """The SimHash of each text as a 64-bit integer."""

    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([text_fingerprint(t, shingle) for t in as_bytes(texts)], np.uint64).view(np.int64))

    return arrow_udf(of, "bigint")(text)


class _Node:
    """Fingerprints ``low`` to ``high`` of the sorted list, alike above their last ``open_bits`` bits."""

    __slots__ = ("children", "low", "one_group", "open_bits")

    def __init__(self, values: list[int], low: int, high: int):
        self.low = low
        self.open_bits = (values[low] ^ values[high - 1]).bit_length()
        self.one_group = not self.open_bits
        self.children = ()
        if self.open_bits:
            half = self.open_bits - 1
            middle = bisect_left(values, values[high - 1] >> half << half, low, high)
            self.children = (_Node(values, low, middle), _Node(values, middle, high))


def close_links(values: list[int], max_bits: int) -> list[tuple[int, int]]:
    """Links (value, smaller value) that join all values within ``max_bits`` of each other, directly or through others.

    ``values`` are distinct and sorted. At most one link is returned for each
    value: nodes whose values are known to be in one group are not compared.
    """
    if len(values) == 2:
        a, b = values
        return [(b, a)] if (a ^ b).bit_count() <= max_bits else []
    group = list(range(len(values)))

    def find(k: int) -> int:
        while group[k] != k:
            group[k] = group[group[k]]
            k = group[k]
        return k

    def settled(node: _Node) -> bool:
        if not node.one_group:
            a, b = node.children
            node.one_group = a.one_group and b.one_group and find(a.low) == find(b.low)
        return node.one_group

    def within(node: _Node) -> None:
        if node.children:
            a, b = node.children
            within(a)
            within(b)
            between(a, b)
            settled(node)

    def between(x: _Node, y: _Node) -> None:
        known = max(x.open_bits, y.open_bits)
        if ((values[x.low] ^ values[y.low]) >> known).bit_count() > max_bits:
            return
        if settled(x) and settled(y) and (a := find(x.low)) == (b := find(y.low)):
            return
        if not known:
            group[max(a, b)] = min(a, b)
            return
        wide, other = (x, y) if x.open_bits >= y.open_bits else (y, x)
        for child in wide.children:
            between(child, other)
        settled(wide)

    within(_Node(values, 0, len(values)))
    return [(v, values[r]) for k, v in enumerate(values) if (r := find(k)) != k]


def _cell_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links of each cell; the rows of a cell follow each other."""
    rest: tuple[np.ndarray, ...] | None = None

    def links(cells: np.ndarray, values: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
        found: list[tuple[int, int]] = []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if b - a > 1:
                found += close_links(sorted(values[a:b].tolist()), max_bits)
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    for batch in batches:
        columns = [np.asarray(c) for c in batch.columns]
        if rest is not None:
            columns = [np.concatenate(pair) for pair in zip(rest, columns)]
        if not len(columns[0]):
            continue
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns[:-1]], axis=0)) + 1
        last = int(change[-1]) if len(change) else 0
        rest = tuple(c[last:] for c in columns)
        if last:
            yield links(columns[0], columns[-1].view(np.uint64), np.concatenate([[0], change]))
    if rest is not None and len(rest[0]):
        yield links(rest[0], rest[-1].view(np.uint64), np.array([0, len(rest[0])]))


def _masks(max_bits: int) -> list[int]:
    """Signed 64-bit masks of each pair of ``max_bits + 2`` bit blocks."""
    edges = [round(k * BITS / (max_bits + 2)) for k in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << BITS) if (m := x | y) >> (BITS - 1) else m for x, y in combinations(blocks, 2)]


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 4, cell_limit: int = 20_000) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all within ``max_bits`` of each other.

    ``fingerprints`` has one column of distinct 64-bit integers. A cell of more
    than ``cell_limit`` of them is dealt into parts, and every two parts are
    compared in a task of their own, so no link is lost and no task holds more
    than about twice the limit.
    """
    masks = _masks(max_bits)
    cells = fingerprints.toDF("value").select("value", F.posexplode(F.array(*[F.col("value").bitwiseAND(F.lit(m)) for m in masks])).alias("band", "bits"))
    large = cells.groupBy("band", "bits").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > cell_limit)
    parts = F.coalesce(F.ceil(F.col("size") / cell_limit).cast("int"), F.lit(1))
    dealt = cells.join(large, ["band", "bits"], "left").withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("value"), F.col("parts")).cast("int"))
    # Part k meets part j in the task numbered by the smaller and the larger of them.
    tasks = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.least(j, F.col("own")) * F.col("parts") + F.greatest(j, F.col("own")))
    tasks = dealt.select("band", "bits", F.explode(tasks).alias("task"), "value")
    together = tasks.repartition("band", "bits", "task").sortWithinPartitions("band", "bits", "task")
    return together.mapInArrow(lambda batches: _cell_links(batches, max_bits), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and group of every row: id, row_id, row_hash, fingerprint, root, component_id.

    Texts are linked when their fingerprints differ in at most ``max_bits``
    bits; a group is everything reachable by links. ``root`` is the smallest
    fingerprint of the group and ``component_id`` its smallest id. Null and
    empty texts have fingerprint 0 and are linked like any other. Rows that
    repeat an id are all listed; rows without an id are grouped but never name
    a group. Other columns of ``docs`` are ignored.
    """
    row_id, row_hash = id_text_key(id_col, text_col)
    rows = checkpointed(docs.select(F.col(id_col).alias("member_id"), row_id.alias("row_id"), row_hash.alias("row_hash"), fingerprint(text_col, shingle).alias("fingerprint")))
    distinct = checkpointed(rows.groupBy("fingerprint").agg(F.min("member_id").alias("smallest")))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "root", "component_id")
    return rows.join(named, "fingerprint").select(F.col("member_id").alias(id_col), "row_id", "row_hash", "fingerprint", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of :func:`near_duplicates`: that with the smallest id."""
    rows = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    order = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), "row_id", "row_hash")
    chosen = rows.groupBy("root").agg(F.min(order).alias("best")).select("best.row_id", "best.row_hash")
    return keep_matching(docs, chosen, id_col, text_col, once=True)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and group of every document."""
    return near_duplicates(documents(spark, tables_dir)).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
