"""Passages repeated across documents, found as chunks of short lines.

A line here ends at words that a hash chooses, about every fourth, so lines
are the same wherever a passage stands. A rolling hash over the hashes of two
lines decides where a chunk of several lines ends. Chunks seen in other places
only point to a repeat: its text is then fetched from the first document that
has it, compared byte by byte, and followed to both sides as far as the words
are equal. That document keeps the passage; the others lose it.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from daybook.llm.tables import documents, unused
from daybook.llm.words import as_bytes
from daybook.sources.store import checkpointed, landed

_WORD = re.compile(rb"[^ \t-\r]+")
_LINE_MASK = np.uint64(3)
_BASE = xxhash.xxh64_intdigest(b"base") | 1
# Shorter chunks are common phrases; they are found again when the text around them is compared.
_LEAST_CHUNK = 8
# At least so many words on either side of the known part of a repeat are compared as well. Ranges begin and
# end at multiples of it, so that the copies of a passage, however many, ask for few different ones.
AROUND = 64


_IN_WORD = np.array([byte not in b" \t\n\x0b\x0c\r" for byte in range(256)])
_BLOCK = 1 << 18


@lru_cache(4)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    up, down = np.full(count, _BASE, np.uint64), np.full(count, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """A 64-bit hash of each word of each text. Words of many texts are hashed together, a block of bytes at a time."""
    joined = b" ".join([b"", *texts, b""])
    starts, hashes, at = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while at < len(joined) - 1:
        # A block begins and ends with a space, so that no word is cut.
        end = joined.rfind(b" ", at + 1, at + _BLOCK)
        end = end if end > 0 else joined.find(b" ", at + 1)
        block = np.frombuffer(joined, np.uint8, end + 1 - at, at)
        inside = _IN_WORD[block]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        up, down = _powers(1 << len(block).bit_length())
        sums = np.cumsum(block * up[: len(block)], dtype=np.uint64)
        hashed = (sums[edges[1::2] - 1] - sums[edges[::2] - 1]) * down[edges[::2]]
        hashes.append((hashed ^ hashed >> np.uint64(32)) * np.uint64(_BASE))
        starts.append(edges[::2] + at)
        at = end
    ends = np.cumsum([len(text) + 1 for text in texts[:-1]], dtype=np.int64) + 1
    return np.split(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), ends)) if texts else []


def chunk_edges(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunk edges as word positions, from 0 to the number of words, and a hash of each chunk. ``words`` holds word hashes."""
    count = len(words)
    up, down = _powers(1 << max(10, count.bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:count], dtype=np.uint64)])
    hashed = lambda edges: (sums[edges[1:]] - sums[edges[:-1]]) * down[edges[:-1]]
    ends = np.flatnonzero((words[:-1] >> np.uint64(40)) & _LINE_MASK == 0) + 1
    lines = np.concatenate([[0], ends, [count]])
    of_line = hashed(lines)
    # The sum is mixed, so that its order says nothing about the words.
    rolled = (of_line[:-1] * np.uint64(31) + of_line[1:]) * np.uint64(_BASE)
    rolled ^= rolled >> np.uint64(29)
    lowest = np.flatnonzero((rolled[1:-1] < rolled[:-2]) & (rolled[1:-1] < rolled[2:])) + 2
    edges = np.concatenate([[0], lines[lowest + 1], [count]])
    return edges, hashed(edges)


def text_chunks(text: Column | str) -> Column:
    """Hash, first word and number of words of each chunk long enough to tell a passage."""

    def of(texts: pa.Array) -> pa.Array:
        offsets, found = [0], [np.empty((3, 0), np.int64)]
        for words in word_hashes(as_bytes(texts)):
            if len(words) >= _LEAST_CHUNK:
                edges, hashes = chunk_edges(words)
                sizes = np.diff(edges)
                long = sizes >= _LEAST_CHUNK
                found.append(np.stack([hashes.view(np.int64)[long], edges[:-1][long], sizes[long]]))
            else:
                found.append(found[0])
            offsets.append(offsets[-1] + found[-1].shape[1])
        columns = np.concatenate(found, axis=1)
        chunks = pa.StructArray.from_arrays([pa.array(columns[0]), pa.array(columns[1].astype(np.int32)), pa.array(columns[2].astype(np.int32))], ["chunk", "start", "words"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), chunks)

    return arrow_udf(of, "array<struct<chunk:bigint,start:int,words:int>>")(text)


def _pieces(text: Column | str, ranges: Column | str) -> Column:
    """The words of each text in given ranges (start, end), with one space between them."""

    def of(texts: pa.Array, asked: pa.Array) -> pa.Array:
        rows = []
        for text, wanted in zip(as_bytes(texts), asked.to_pylist()):
            words = text.split()
            rows.append([{"start": r["start"], "end": r["end"], "piece": b" ".join(words[r["start"] : r["end"]])} for r in wanted])
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("piece", pa.binary())])))

    return arrow_udf(of, "array<struct<start:int,end:int,piece:binary>>")(text, ranges)


def without_repeats(text: bytes, repeats: list[tuple[int, bytes]], min_words: int) -> tuple[bytes, int, int]:
    """``text`` without the words that equal a repeat over ``min_words`` words or more; number of passages and words removed.

    A repeat is the position of its first word in ``text`` and the words to compare.
    """
    places = [m.span() for m in _WORD.finditer(text)]
    words = text.split()
    gone = np.zeros(len(words) + 1, bool)
    for at, piece in repeats:
        other = piece.split()
        skip = max(0, -at)
        same = np.array([False, *(a == b for a, b in zip(words[at + skip :], other[skip:])), False])
        change = np.flatnonzero(same[1:] != same[:-1])
        for start, end in zip(change[::2], change[1::2]):
            if end - start >= min_words:
                gone[at + skip + start : at + skip + end] = True
    change = np.flatnonzero(np.diff(np.concatenate([[False], gone])))
    parts, kept = [], 0
    for start, end in zip(change[::2], change[1::2]):
        parts.append(text[kept : places[start][0]])
        kept = places[end][0] if end < len(places) else len(text)
    return b"".join([*parts, text[kept:]]), len(change) // 2, int(gone.sum())


def _cleaned(text: Column | str, repeats: Column | str, min_words: int) -> Column:
    def of(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for text, repeat in zip(texts.cast(pa.binary()), found):
            if repeat.is_valid:
                cleaned, passages, words = without_repeats(text.as_py(), [(r["at"], r["piece"]) for r in repeat.as_py()], min_words)
                rows.append({"text": cleaned, "passages": passages, "words": words} if words else None)
            else:
                rows.append(None)
        return pa.array(rows, pa.struct([("text", pa.binary()), ("passages", pa.int32()), ("words", pa.int64())])).cast(pa.struct([("text", pa.string()), ("passages", pa.int32()), ("words", pa.int64())]))

    return arrow_udf(of, "struct<text:string,passages:int,words:bigint>")(text, repeats)


def repeated_passages(docs: DataFrame, row: str, id_col: str, text_col: str) -> DataFrame:
    """For each row with a repeat: its id and ``row`` hash, and in ``repeats`` where to compare it with which words of an earlier document.

    The first document is that with the smallest id; rows without an id come last.
    """
    chunks = docs.select(F.col(id_col).alias("id"), F.col(row).alias("row"), F.explode(text_chunks(text_col)).alias("c"))
    chunks = landed(chunks.select("id", "row", "c.chunk", "c.start", "c.words"), "chunks")
    # Most chunks are found once. Counting moves only their hashes; places follow for the others.
    repeated = landed(chunks.groupBy("chunk").count().where("count > 1").select("chunk"), "repeated-chunks")
    places = landed(chunks.join(repeated, "chunk"), "repeated-places")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row", "start")).alias("first")
    firsts = places.groupBy("chunk").agg(first).select("chunk", F.col("first.id").alias("keeper_id"), F.col("first.row").alias("keeper"), F.col("first.start").alias("keeper_start"))
    found = places.join(firsts, "chunk").where((F.col("row") != F.col("keeper")) | (F.col("start") != F.col("keeper_start")))
    # Chunks at the same distance from those of one document are one repeat.
    runs = found.groupBy("id", "row", "keeper_id", "keeper", (F.col("start") - F.col("keeper_start")).alias("shift")).agg(F.min("keeper_start").alias("first"), F.max(F.col("keeper_start") + F.col("words")).alias("last"))
    start, end = F.floor(F.col("first") / AROUND) - 1, F.ceil(F.col("last") / AROUND) + 1
    runs = checkpointed(runs.select("id", "row", "keeper_id", "keeper", "shift", (F.greatest(start, F.lit(0)) * AROUND).cast("int").alias("start"), (end * AROUND).cast("int").alias("end")))
    asked = runs.select("keeper_id", "keeper", "start", "end").distinct().groupBy("keeper_id", "keeper").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    # A written table has a known size: while it is small, it is sent to all tasks, and no text moves.
    asked = landed(asked, "asked-ranges")
    keepers = docs.join(asked, _same_row(docs, asked, row, "keeper", id_col, "keeper_id"))
    pieces = keepers.select("keeper", F.explode(_pieces(docs[text_col], asked["ranges"])).alias("p")).select("keeper", "p.start", "p.end", "p.piece")
    # Rows that repeat an id and text give each piece again.
    compared = runs.join(pieces.dropDuplicates(["keeper", "start", "end"]), ["keeper", "start", "end"])
    return compared.groupBy("id", "row").agg(F.collect_list(F.struct((F.col("start") + F.col("shift")).alias("at"), "piece")).alias("repeats"))


def _same_row(docs: DataFrame, other: DataFrame, row: str, other_row: str, id_col: str, other_id: str) -> Column:
    """Joins rows by hash and id. Where both joins of a job move the texts, they have the same keys, and Spark moves them once."""
    return (docs[row] == other[other_row]) & docs[id_col].eqNullSafe(other[other_id])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 30) -> DataFrame:
    """``docs`` without repeated passages in their texts, and with two more columns: removed_passages and removed_words.

    Of each passage of at least ``min_words`` words, the copy in the document
    with the smallest id stays, and there the first. Rows without an id lose
    what any row with an id has. Rows that repeat an id and text are treated
    alike. A null text stays null. The two columns get underscores at their end
    where ``docs`` has such names.
    """
    key, found_id, found_row, repeats, cleaned, passages, words = (unused(docs, n) for n in ("row", "found_id", "found_row", "repeats", "cleaned", "removed_passages", "removed_words"))
    keyed = docs.withColumn(key, F.xxhash64(F.col(id_col).isNull(), F.col(id_col), F.col(text_col)))
    found = repeated_passages(keyed, key, id_col, text_col).toDF(found_id, found_row, repeats)
    joined = keyed.join(found, _same_row(keyed, found, key, found_row, id_col, found_id), "left").withColumn(cleaned, _cleaned(text_col, repeats, min_words))
    others = [F.col(f"`{c}`") if c != text_col else F.coalesce(F.col(f"{cleaned}.text"), F.col(text_col)).alias(c) for c in docs.columns]
    return joined.select(*others, F.coalesce(F.col(f"{cleaned}.passages"), F.lit(0)).alias(passages), F.coalesce(F.col(f"{cleaned}.words"), F.lit(0)).cast("bigint").alias(words))


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has."""
    return remove_repeated_passages(documents(spark, tables_dir).select("doc_id", "text"))
