"""Quality rules: simple limits on each text, and lines repeated across a host's documents.

Lines are compared by a hash of their normalised form. A line that many
different documents of one host carry is navigation or another template, not
content. A document that has too few words left without such lines is
rejected, as is one that fails the limits on its own.

Copies of one document share their lines too, edited ones included. So a
document counts only if it has enough words of its own: words in lines that
few others have, and that are not edited versions of lines that many have.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from daybook.llm.tables import documents, id_text_key, keep_matching
from daybook.llm.words import as_bytes, text_stats
from daybook.sources.store import checkpointed, landed

_NUMBERS = re.compile(rb"[0-9]+")
# A changed word changes three windows of a line, so a line and its edited version have at least three of six marks in common.
_WINDOW = 3
_MARKS = 6
_FACTORS = [np.uint64(xxhash.xxh64_intdigest(b"word", k) | 1) for k in range(_WINDOW)]
_CACHED_WORDS = 500_000


def normalised_line(line: bytes) -> bytes:
    """Lower case, single spaces, and every number as 0."""
    return _NUMBERS.sub(b"0", b" ".join(line.lower().split()))


def line_marks(lines: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    """For each normalised line, the smallest hashes of its word windows, repeated where it has few; ``known`` holds word hashes."""
    words = [line.split() for line in lines]
    flat = list(chain.from_iterable(words))
    if len(known) > _CACHED_WORDS:
        known.clear()
    for word in set(flat).difference(known):
        known[word] = xxhash.xxh64_intdigest(word)
    hashes = np.fromiter(map(known.__getitem__, flat), np.uint64, len(flat))
    sizes = np.array([len(w) for w in words])
    line = np.repeat(np.arange(len(lines)), sizes)
    # Windows that reach into the next line are left out; a line shorter than a window is one.
    mixed = hashes * _FACTORS[0]
    for k in range(1, _WINDOW):
        mixed[: len(flat) - k] += np.where(line[k:] == line[: len(flat) - k], hashes[k:] * _FACTORS[k], np.uint64(0))
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = place <= np.maximum(np.repeat(sizes, sizes) - _WINDOW, 0)
    line, mixed = line[whole], (mixed[whole] ^ (mixed[whole] >> np.uint64(31))) * _FACTORS[1] >> np.uint64(33)
    order = np.lexsort((mixed, line))
    line, mixed = line[order], mixed[order]
    counts = np.bincount(line, minlength=len(lines))
    starts = np.cumsum(counts) - counts
    return mixed[starts[:, None] + np.minimum(np.arange(_MARKS), counts[:, None] - 1)].astype(np.int32)


_LINES = "struct<hashes:array<bigint>,words:array<int>,marks:array<array<int>>>"


def line_hashes(text: Column | str) -> Column:
    """For each text, the hash of each distinct normalised line, the words that it accounts for, and its marks."""

    def of(texts: pa.Array) -> pa.Array:
        offsets, hashes, words, marks, known = [0], [], [], [np.empty((0, _MARKS), np.int32)], {}
        for text in as_bytes(texts):
            found: dict[bytes, int] = {}
            for line in text.split(b"\n"):
                if n := len(line.split()):
                    line = normalised_line(line)
                    found[line] = found.get(line, 0) + n
            if found:
                hashes += map(xxhash.xxh64_intdigest, found)
                words += found.values()
                marks.append(line_marks(list(found), known))
            offsets.append(len(hashes))
        at, all_marks = pa.array(offsets, pa.int32()), np.concatenate(marks)
        inner = pa.ListArray.from_arrays(pa.array(np.arange(len(all_marks) + 1) * _MARKS, pa.int32()), pa.array(all_marks.ravel()))
        columns = [pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array(words, pa.int32()), inner]
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(at, x) for x in columns], ["hashes", "words", "marks"])

    return arrow_udf(of, _LINES)(text)


def base_failed(stats: Column, min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    """Whether a text has too few words, or too many of them in five-word windows that repeat."""
    return (stats["n_words"] < min_words) | (100 * stats["n_repeat_words"] > max_repeat_percent * stats["n_words"])


def host_lines(rows: DataFrame, max_documents: int, min_words: int, own_share: float = 0.04) -> DataFrame:
    """Lines (host, line) that more than ``max_documents`` different documents of a host carry.

    Equal texts are one document. Of the others, those count that have
    ``min_words`` words of their own, and ``own_share`` of all their words. A
    page with a long menu does, but not an edited copy: its lines are carried
    by the other copies, or share marks with a line that is. All counts are
    exact, so the result depends on the data alone.
    """
    texts = rows.select("host", "text_hash", F.col("stats.n_words").alias("n_words"), "hashes", "words", "marks").dropDuplicates(["host", "text_hash"])
    lines = checkpointed(texts.select("host", "text_hash", "n_words", F.explode(F.arrays_zip("hashes", "words", "marks")).alias("at"))
        .select("host", "text_hash", "n_words", F.col("at.hashes").alias("line"), F.col("at.words").alias("words"), F.col("at.marks").alias("marks")))
    # Written tables have a known size, by which the planner chooses how to join them.
    frequent = landed(lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") > max_documents).select("host", "line"), "frequent-lines")
    carried = lines.join(frequent, ["host", "line"])
    marks = landed(carried.select("host", F.explode("marks").alias("mark")).distinct(), "frequent-marks")
    others = lines.join(frequent, ["host", "line"], "left_anti").select("host", "text_hash", "line", "words", F.explode("marks").alias("mark"))
    edited = others.join(marks, ["host", "mark"], "left_semi").select("host", "text_hash", "line", "words").distinct()
    shared = carried.select("host", "text_hash", "words").unionByName(edited.select("host", "text_hash", "words")).groupBy("host", "text_hash").agg(F.sum("words").alias("shared"))
    own = F.col("n_words") - F.col("shared")
    different = carried.join(shared, ["host", "text_hash"]).where((own >= min_words) & (own >= own_share * F.col("n_words")))
    return landed(different.groupBy("host", "line").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") > max_documents).select("host", "line"), "template-lines")


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_documents: int = 50, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """Counts and verdict of every row: id, row_hash, stats, base_failed, template_words, kept.

    A null text has no words. Rows without a host form one host. ``row_hash``
    tells rows apart that share an id; rows that share id and text get the same
    verdict, once for each row. Other columns of ``docs`` are ignored.
    """
    row_id, row_hash = id_text_key(id_col, text_col)
    rows = checkpointed(
        docs.select(F.col(id_col).alias("id"), row_id.alias("row_id"), row_hash.alias("row_hash"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), F.xxhash64(text_col).alias("text_hash"), text_stats(text_col).alias("stats"), line_hashes(text_col).alias("lines"))
        .select("id", "row_id", "row_hash", "host", "text_hash", "stats", "lines.*")
    )
    templates = host_lines(rows, max_documents, min_words)
    template = (
        rows.select("row_id", "row_hash", "host", "hashes", "words").distinct().select("row_id", "row_hash", "host", F.explode(F.arrays_zip("hashes", "words")).alias("at"))
        .select("row_id", "row_hash", "host", F.col("at.hashes").alias("line"), F.col("at.words").alias("words"))
        .join(templates, ["host", "line"])
        .groupBy("row_id", "row_hash", "host").agg(F.sum("words").alias("template_words"))
    )
    judged = rows.join(template, ["row_id", "row_hash", "host"], "left").withColumns({"template_words": F.coalesce("template_words", F.lit(0)), "base_failed": base_failed(F.col("stats"), min_words, max_repeat_percent)})
    depleted = F.col("stats.n_words") - F.col("template_words") < min_words
    return judged.select(F.col("id").alias(id_col), "row_id", "row_hash", "stats", "base_failed", "template_words", (~F.col("base_failed") & ~depleted).alias("kept"))


def drop_poor_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", **limits: int) -> DataFrame:
    """``docs`` without the rows that :func:`quality_verdicts` rejects."""
    verdicts = quality_verdicts(docs, id_col, text_col, host_col, **limits)
    return keep_matching(docs, verdicts.where("kept").select("row_id", "row_hash"), id_col, text_col)


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    verdicts = quality_verdicts(documents(spark, tables_dir))
    counts = [F.col(f"stats.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return verdicts.select("doc_id", *counts, "base_failed", "kept", "template_words")
