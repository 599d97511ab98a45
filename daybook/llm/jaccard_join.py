"""Similarity join of texts by the Jaccard index of their word shingles.

Each set of shingles is ordered from rare to common, so two similar sets share
a shingle near their start: only these prefixes are joined. Candidates must
pass a length, a positional and a suffix filter before their whole texts are
compared. Texts with equal sets form one class and are joined once.

Groups of similar texts are not spelled out as pairs. Among the texts that
share a shingle, all are first compared with the most typical one. After that,
only texts that are not yet in one group are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from daybook.llm.tables import documents, id_text_key
from daybook.llm.words import WordHashes, as_bytes
from daybook.operators.components import connected_components
from daybook.sources.store import checkpointed

# Shingle counts are added up in this many cells, by hash: 1 MB once they are rounded.
CELLS = 1 << 20
_BLOCK = 1 << 14
# The suffix filter compares how many shingles two sets have in each of these parts of the hash range.
PARTS = 64


class ShingleHasher:
    """64-bit hashes of a text's word shingles, from the hashes of its words."""

    def __init__(self, size: int):
        self.size = size
        self.words = WordHashes()
        self.factors = [np.uint64(xxhash.xxh64_intdigest(b"word", k) | 1) for k in range(size)]
        self.mixer = np.uint64(xxhash.xxh64_intdigest(b"mix") | 1)

    def hashes(self, text: bytes) -> np.ndarray:
        """Distinct hashes in ascending order. A text of fewer words is one shingle; one without words has none."""
        words = text.lower().split()
        of_word = self.words
        values = np.array([of_word[w] for w in words], np.uint64)
        size = min(self.size, len(values))
        if not size:
            return values
        count = len(values) - size + 1
        mixed = np.zeros(count, np.uint64)
        for k in range(size):
            mixed += values[k : k + count] * self.factors[k]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * self.mixer
        return np.unique(mixed ^ (mixed >> np.uint64(29)))


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(CELLS - 1)).astype(np.int64)


def shingle_counts(docs: DataFrame, text_col: str, size: int) -> np.ndarray:
    """How common each cell of shingles is in all texts: eighths of the binary logarithm of its count, at most 255."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = ShingleHasher(size), np.zeros(CELLS, np.int64)
        for batch in batches:
            found, held = [], 0
            for text in as_bytes(batch.column(0)):
                found.append(_cell(hasher.hashes(text)))
                held += len(found[-1])
                if held > CELLS:
                    counts += np.bincount(np.concatenate(found), minlength=CELLS)
                    found, held = [], 0
            if held:
                np.add.at(counts, np.concatenate(found), 1)
        blocks = np.flatnonzero(counts.reshape(-1, _BLOCK).any(1))
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array([counts[b * _BLOCK : (b + 1) * _BLOCK].tobytes() for b in blocks], pa.binary())], ["block", "counts"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns)):
                total[block] = total.get(block, 0) + np.frombuffer(counts, np.int64)
        levels = [np.minimum(255, np.rint(8 * np.log2(1 + c))).astype(np.uint8).tobytes() for c in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array(levels, pa.binary())], ["block", "levels"])

    schema = "block int, {} binary"
    parts = docs.select(F.col(text_col)).mapInArrow(of_task, schema.format("counts")).repartition("block")
    levels = np.zeros(CELLS, np.uint8)
    for row in parts.mapInArrow(added, schema.format("levels")).toLocalIterator():
        levels[row["block"] * _BLOCK : (row["block"] + 1) * _BLOCK] = np.frombuffer(row["levels"], np.uint8)
    return levels


_PROFILE = "struct<n:bigint,high:bigint,low:bigint,typical:double,parts:array<smallint>,prefix:array<bigint>>"


def shingle_profile(text: Column | str, levels: np.ndarray, size: int, percent: int) -> Column:
    """What the join needs of each text: set size, 128-bit digest of the set, mean commonness, sizes of its parts, and its prefix.

    The prefix holds the rarest shingles, so many that a set of at least
    ``percent`` percent similarity must have one of them in its own prefix.
    """

    def of(texts: pa.Array) -> pa.Array:
        hasher, rows = ShingleHasher(size), []
        for text in as_bytes(texts):
            hashes = hasher.hashes(text)
            n, level = len(hashes), levels[_cell(hashes)]
            # The commonness goes first, so that sorting puts rare shingles in front; equal ones are in the order of their hashes.
            ordered = np.sort((hashes >> np.uint64(9)) | (level.astype(np.uint64) << np.uint64(55)))
            digest = xxhash.xxh3_128_digest(hashes.tobytes())
            high, low = np.frombuffer(digest, np.int64).tolist()
            parts = np.minimum(np.bincount((hashes >> np.uint64(58)).astype(np.int64), minlength=PARTS), 32767)
            rows.append((n, high, low, float(level.mean()) if n else 0.0, parts.astype(np.int16), ordered[: n - (percent * n + 99) // 100 + 1].astype(np.int64) if n else ordered.astype(np.int64)))
        n, high, low, typical, parts, prefix = zip(*rows) if rows else ((),) * 6
        lists = lambda arrays, kind: pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(np.concatenate([np.empty(0, kind), *arrays])))
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(typical, pa.float64()), lists(parts, np.int16), lists(prefix, np.int64)], ["n", "high", "low", "typical", "parts", "prefix"])

    return arrow_udf(of, _PROFILE)(text)


def _with_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that share their shingle with others, each with the first row of that shingle.

    Rows come by shingle, the most typical set first. A single row of each
    shingle is held back until the next one comes.
    """
    held: list[np.ndarray] | None = None  # the first row of the last shingle, not yet given out
    leader: list[np.ndarray] | None = None
    for batch in batches:
        columns = [np.asarray(c) for c in batch.columns]
        if not len(columns[0]):
            continue
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
            held = leader = None
        shingle = columns[0]
        new = np.concatenate([[leader is None or shingle[0] != leader[0][0]], shingle[1:] != shingle[:-1]])
        starts = np.flatnonzero(new)
        # Rows before the first start continue the shingle of the last batch.
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        sizes = np.diff(np.append(starts, len(new)))
        shared = np.ones(len(new), bool)
        shared[starts[sizes == 1]] = False
        led = [np.where(first >= 0, c[first], leader[k][0] if leader else c[0]) for k, c in enumerate(columns[1:], 1)]
        last = starts[-1] if len(starts) else None
        if last is not None:
            if sizes[-1] == 1:
                held = [c[last:] for c in columns]
            leader = None if sizes[-1] == 1 else [c[last : last + 1] for c in columns]
        yield pa.RecordBatch.from_arrays([pa.array(c[shared]) for c in (*columns, *led)], ["shingle", "node", "n", "at", "leader", "leader_n", "leader_at"])


def _needed(n: Column, other: Column, percent: int) -> Column:
    """Smallest number of common shingles for two set sizes."""
    return F.ceil(percent * (n + other) / (100 + percent))


def _may_link(n: Column, at: Column, other: Column, other_at: Column, percent: int) -> Column:
    """Length filter, and positional filter: shingles from the common one on must be enough."""
    length = 100 * F.least(n, other) >= percent * F.greatest(n, other)
    # Shingles before the common one can be common too, but then the pair is found there as well.
    return length & (F.least(n - at, other - other_at) >= _needed(n, other, percent))


def _compared(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose whole texts are similar. Rows come by ``a``; its own text (kind 0) goes before those to compare it with."""
    hasher, current, own = ShingleHasher(size), None, None
    for batch in batches:
        found = []
        a, _, kind, b = (c.to_pylist() for c in batch.columns[:4])
        for left, k, right, text in zip(a, kind, b, as_bytes(batch.column(4))):
            hashes = hasher.hashes(text)
            if k == 0:
                current, own = left, hashes
            elif left == current:
                common = len(np.intersect1d(own, hashes, assume_unique=True))
                if 100 * common >= percent * (len(own) + len(hashes) - common):
                    found.append((left, right))
        links = np.array(found, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def similar_pairs(pairs: DataFrame, sets: DataFrame, docs: DataFrame, text_col: str, id_col: str, size: int, percent: int, salts: int = 32) -> DataFrame:
    """Those of the distinct candidates (a, b) whose sets reach the similarity.

    The suffix filter goes first: sets differ by at least as many shingles as
    the sizes of their parts. Then the text of ``a`` is sent once to each of up
    to ``salts`` tasks that compare it with the texts of its candidates.
    """
    sizes = lambda x: sets.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("parts").alias(f"parts_{x}"))
    joined = pairs.join(sizes("a"), "a").join(sizes("b"), "b")
    differ = F.aggregate(F.zip_with("parts_a", "parts_b", lambda x, y: F.abs(x.cast("int") - y.cast("int"))), F.lit(0), lambda total, x: total + x)
    close = joined.where(differ <= F.col("n_a") + F.col("n_b") - 2 * _needed(F.col("n_a"), F.col("n_b"), percent))
    close = checkpointed(close.select("a", F.pmod(F.xxhash64("b"), F.lit(salts)).alias("part"), "b"))
    row_id, row_hash = id_text_key(id_col, text_col)
    wanted = close.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(sets.select("node", "row_id", "row_hash"), "node")
    texts = docs.select(row_id.alias("row_id"), row_hash.alias("row_hash"), F.col(text_col).alias("text")).join(wanted, ["row_id", "row_hash"]).select("node", "text")
    own = close.select("a", "part").distinct().join(texts.withColumnRenamed("node", "a"), "a").select("a", "part", F.lit(0).alias("kind"), F.col("a").alias("b"), "text")
    others = close.join(texts.withColumnRenamed("node", "b"), "b").select("a", "part", F.lit(1).alias("kind"), "b", "text")
    together = own.unionByName(others).repartition("a", "part").sortWithinPartitions("a", "part", "kind")
    return together.mapInArrow(lambda batches: _compared(batches, size, percent), "a bigint, b bigint")


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Set size and group of every row: id, n_shingles, component_id.

    Two texts are linked when their sets of ``size``-word shingles (lower case)
    have at least ``percent`` percent of their union in common; a group is
    everything reachable by links, and ``component_id`` its smallest id. A text
    with fewer words is one shingle. Null texts and texts without words have no
    shingles and are linked with nothing. Rows that repeat an id are all
    listed; rows without an id are grouped but never name a group. Other
    columns of ``docs`` are ignored.
    """
    levels = shingle_counts(docs, text_col, size)
    row_id, row_hash = id_text_key(id_col, text_col)
    profiled = docs.select(F.col(id_col).alias("member_id"), row_id.alias("row_id"), row_hash.alias("row_hash"), shingle_profile(text_col, levels, size, percent).alias("p"))
    rows = checkpointed(profiled.select("member_id", "row_id", "row_hash", "p.*"))
    digest = ["n", "high", "low"]
    # Equal sets are one class; one text stands for it.
    classes = rows.where("n > 0").groupBy(*digest).agg(F.min("member_id").alias("smallest"), F.min(F.struct("row_id", "row_hash")).alias("row"))
    classes = checkpointed(classes.select(F.monotonically_increasing_id().alias("node"), *digest, "smallest", "row.row_id", "row.row_hash"))
    chosen = rows.join(classes.select("node", "row_id", "row_hash"), ["row_id", "row_hash"]).dropDuplicates(["node"])
    sets = checkpointed(chosen.select("node", "row_id", "row_hash", "n", "typical", "parts", "prefix"))

    postings = sets.select(F.posexplode("prefix").alias("at", "shingle"), "node", "n", "typical")
    ordered = postings.repartition("shingle").sortWithinPartitions("shingle", F.desc("typical"), F.desc("n"), "node").select("shingle", "node", "n", F.col("at").cast("bigint").alias("at"))
    shared = checkpointed(ordered.mapInArrow(_with_leaders, "shingle bigint, node bigint, n bigint, at bigint, leader bigint, leader_n bigint, leader_at bigint"))
    near = _may_link(F.col("n"), F.col("at"), F.col("leader_n"), F.col("leader_at"), percent)
    with_leaders = shared.where((F.col("node") != F.col("leader")) & near).select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    arguments = (sets, docs, text_col, id_col, size, percent)
    links = checkpointed(similar_pairs(with_leaders, *arguments))

    # Shingles whose texts are not all in one group yet.
    grouped = shared.join(connected_components(links), "node", "left").select("shingle", "node", "n", "at", F.coalesce("root", "node").alias("root"))
    mixed = grouped.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("shingle")
    left = checkpointed(grouped.join(mixed, "shingle"))
    x, y = left.alias("x"), left.alias("y")
    meet = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") < F.col("y.root")) & _may_link(F.col("x.n"), F.col("x.at"), F.col("y.n"), F.col("y.at"), percent)
    across = x.join(y, meet).select(F.col("x.node").alias("x"), F.col("y.node").alias("y")).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    compared = with_leaders.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = links.unionByName(similar_pairs(across.join(compared, ["a", "b"], "left_anti"), *arguments))

    groups = connected_components(links)
    rooted = classes.join(groups, "node", "left").select(*digest, "smallest", F.coalesce("root", "node").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("smallest").alias("component_id")), "root").select(*digest, "component_id")
    grouped_rows = rows.select("member_id", *digest).join(named, digest, "left")
    return grouped_rows.select(F.col("member_id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("member_id")).otherwise(F.col("component_id")).alias("component_id"))


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and group of every document."""
    return similar_texts(documents(spark, tables_dir))
