"""Toxicity: a weighted lexicon matched in folded text.

Look-alike letters and digits used as letters are folded first. The lexicon
holds word beginnings and short whole words, learned from labelled documents
and added to a short general list; an Aho-Corasick automaton finds all of them in one pass. Words
inside an exception phrase do not count. The weight found is set against the
length of the text and turned into a probability.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from daybook.llm.tables import documents
from daybook.sources.store import checkpointed
from daybook.sources.tables import read_table

# Insults in English, German, French and Spanish that count without any labels.
GENERAL_WORDS = (
    "idiot", "moron", "imbecile", "stupid", "loser", "scum", "trash", "garbage", "pathetic", "worthless", "disgusting", "clown", "dumbass", "bastard",
    "arschloch", "dummkopf", "vollidiot", "abschaum", "connard", "salaud", "abruti", "imbécile", "estúpido", "imbécil", "escoria", "gilipollas",
)
# Harmless phrases with such words, in the same languages ("loser" is German for loose, "escoria" Spanish for slag).
EXCEPTIONS = (
    "trash can", "trash bin", "garbage collection", "garbage collector", "garbage truck", "clown fish", "circus clown", "stupid question",
    "loser tee", "loser verbund", "clownfisch", "poisson clown", "clown de cirque", "escoria volcánica", "escoria de alto horno",
)
# Cyrillic and Greek letters that look like the Latin letter below them, as small or as capital letters.
LOOK_ALIKES = str.maketrans(
    "аеіјкорсухѕԁһтмнвηνοαιρτυκ",
    "aeijkopcyxsdhtmhbnvoaiptuk",
)
DIGITS_AS_LETTERS = str.maketrans("013457@$", "oieastas")
# Other ASCII characters that are not letters end a word.
_BREAKS = str.maketrans({chr(c): " " for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in "@$"})
# Marks that form no letter, and characters that are not shown, such as zero-width spaces.
_UNSEEN = {c: None for c in range(0x80, 0x10000) if unicodedata.category(chr(c)) in ("Mn", "Me", "Cf")}
_FOLD = {**_UNSEEN, **_BREAKS, **LOOK_ALIKES, **DIGITS_AS_LETTERS}
# Three or more single letters with a dot or another sign between them.
_SPELLED = re.compile(r"(?<![^\W_])[^\W_](?:[.*_-][^\W_]){2,}(?![^\W_])")
_SIGNS = str.maketrans("", "", ".*_-")
_GENERAL_WEIGHT = 4.0
_STEM_SIZES = range(4, 11)


def fold(text: str) -> str:
    """Lower case with look-alikes as Latin letters; words have one space before them and no punctuation."""
    if not text.isascii():
        # Full-width and mathematical letters become plain ones. Accented letters stay: without accents, harmless words look like toxic ones.
        text = unicodedata.normalize("NFKC", text).translate(_UNSEEN)
    text = _SPELLED.sub(lambda found: found[0].translate(_SIGNS), text.lower())
    return " " + " ".join(text.translate(_FOLD).split()) + " "


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings (whole words, if a space ends them) with weights, exception phrases, and the scale that turns weight and length into a score."""

    weights: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = EXCEPTIONS
    # Intercept, and factors of the logarithms of total weight and of weight per 100 words.
    scale: tuple[float, float, float] = (-4.0, 1.0, 1.5)


@lru_cache(4)
def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for stem, weight in lexicon.weights:
        found.add_word(" " + stem, (len(stem), weight))
    for phrase in lexicon.exceptions:
        if folded := fold(phrase).strip():
            found.add_word(f" {folded} ", (len(folded), None))
    found.make_automaton()
    return found


def lexicon_weight(text: str, lexicon: Lexicon) -> tuple[float, int]:
    """Total weight of the words found outside exception phrases, and the number of words."""
    folded = fold(text)
    words: dict[int, float] = {}
    excepted = []
    if lexicon.weights:
        for end, (size, weight) in _automaton(lexicon).iter(folded):
            if weight is None:
                excepted.append((end - size, end))
            else:
                start = end - size + 1
                words[start] = max(words.get(start, 0.0), weight)
    total, at, covered = 0.0, 0, 0
    excepted.sort()
    for start in sorted(words):
        while at < len(excepted) and excepted[at][0] <= start:
            covered = max(covered, excepted[at][1])
            at += 1
        if start >= covered:
            total += words[start]
    return total, folded.count(" ") - 1


def _measure(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Logarithms of total weight and of weight per 100 words (of texts as long as 20 words, at least)."""
    rows = np.array([lexicon_weight(t or "", lexicon) for t in texts.to_pylist()], float).reshape(-1, 2)
    return np.log1p(np.column_stack([rows[:, 0], 100 * rows[:, 0] / np.maximum(rows[:, 1], 20)]))


def toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """Probability that a text is toxic; a null text counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        a, *b = lexicon.scale
        return pa.array(1 / (1 + np.exp(-(a + _measure(texts, lexicon) @ np.array(b)))))

    return arrow_udf(score, "double")(F.col(text) if isinstance(text, str) else text)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Text and label (0/1 in ``toxic``) of up to ``most`` documents of either label, chosen by a hash of their id."""
    pick = lambda label: labels.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # At most 2 * most rows of two numbers.
    return docs.join(F.broadcast(pick(0).unionByName(pick(1))), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))


def word_stems(text: str | None) -> set[str]:
    """Beginnings of a text's words; words too short for one are taken whole, with a space at their end."""
    words = set(fold(text or "").split())
    return {w[:n] for w in words for n in _STEM_SIZES if len(w) >= n} | {w + " " for w in words if len(w) < _STEM_SIZES[0]}


def _stem_counts(batches: Iterator[pa.RecordBatch], most: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Numbers of toxic and of other documents with each stem, in parts of about ``most`` stems to be added up."""
    counts = Counter(), Counter()

    def part() -> pa.RecordBatch:
        stems = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(stems, pa.string()), *(pa.array([counts[label][s] for s in stems], pa.int64()) for label in (1, 0))]
        return pa.RecordBatch.from_arrays(columns, ["stem", "toxic", "other"])

    for batch in batches:
        for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
            counts[toxic].update(word_stems(text))
            if len(counts[0]) + len(counts[1]) > most:
                yield part()
                counts = Counter(), Counter()
    yield part()


def learn_lexicon(sample: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS, max_other: float = 0.02) -> Lexicon:
    """Learn word beginnings, short words, weights and scale from rows with a text and a 0/1 label ``toxic``.

    Candidates are stems found almost only in toxic documents. Of these, each
    step takes the one in most toxic documents that have none yet, so that
    words which merely repeat in copies of a document are left out. Without
    both labels the general word list and scale are used.
    """
    general = {fold(w).strip(): _GENERAL_WEIGHT for w in GENERAL_WORDS}
    plain = Lexicon(tuple(general.items()), exceptions)
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return plain
    least = max(3, sizes[1] // 200)
    counts = sample.select("text", "toxic").mapInArrow(_stem_counts, "stem string, toxic bigint, other bigint").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    # Harmless stems are left out before anything is collected, so they take no place from rare toxic ones.
    rare = {r["stem"]: r["other"] for r in counts.where((F.col("toxic") >= least) & (F.col("other") <= max_other * F.col("toxic"))).collect()}
    left = [set(r["stems"]) for r in _document_stems(sample.where("toxic = 1"), list(rare)).collect()]
    chosen = dict(general)
    while counted := Counter(stem for stems in left for stem in stems):
        best = max(counted, key=lambda stem: (counted[stem], len(stem), stem))
        if counted[best] < least:
            break
        odds = counted[best] / sizes[1] / ((rare[best] + 0.5) / sizes[0])
        chosen[best] = round(min(8.0, max(1.0, math.log(odds))), 3)
        left = [stems for stems in left if best not in stems]
    return _scaled(sample, Lexicon(tuple(chosen.items()), exceptions))


def _document_stems(sample: DataFrame, stems: list[str]) -> DataFrame:
    """For each text, those of ``stems`` that it has."""
    wanted = frozenset(stems)

    def of(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(word_stems(t) & wanted) for t in texts.to_pylist()], pa.list_(pa.string()))

    return sample.select(arrow_udf(of, "array<string>")("text").alias("stems"))


def _scaled(sample: DataFrame, lexicon: Lexicon, penalty: float = 1.0) -> Lexicon:
    """``lexicon`` with the scale of a logistic regression on the sample's measures."""
    measured = sample.select("toxic", arrow_udf(lambda t: pa.array(_measure(t, lexicon).tolist(), pa.list_(pa.float64())), "array<double>")("text").alias("m")).toPandas()
    x = np.column_stack([np.ones(len(measured)), np.array(measured["m"].tolist())])
    y = measured["toxic"].to_numpy(float)
    w = np.zeros(3)
    ridge = np.diag([1e-3, penalty, penalty])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return Lexicon(lexicon.weights, lexicon.exceptions, tuple(map(float, w)))


def learnable(doc_id: Column) -> Column:
    """Whether a document's label may be learned from; a fifth of all documents are held out to measure the scores."""
    return F.crc32(doc_id.cast("string")) % 5 != 0


def toxicity_scores_job(spark: SparkSession, tables_dir: str, sample_size: int = 8000) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted. Learned from ``sample_size`` documents of either label at most."""
    docs = documents(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels").where(learnable(F.col("doc_id")))
    lexicon = learn_lexicon(checkpointed(labelled_sample(docs, labels, sample_size)))
    scored = docs.select("doc_id", (~learnable(F.col("doc_id"))).alias("held_out"), toxicity("text", lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
