"""Counts over whole texts, taken in one pass per Arrow batch.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. In UTF-8 these are single bytes, so texts are
split as bytes without decoding them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SPACES = b" \t\n\x0b\x0c\r"
# Second and later bytes of a UTF-8 character.
_CONTINUATION = bytes(range(0x80, 0xC0))

STAT_FIELDS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_upper",
    "n_digits",
    "n_bangs",
    "n_lines",
]


class WordHashes(dict):
    """64-bit hashes of words, each computed once; forgotten when there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def as_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def repeated_window_words(words: list[bytes], size: int = 5) -> int:
    """Number of words that lie in a ``size``-word window found twice or more in the text."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    # Windows get exact ranks word by word: a rank below n and a word number
    # below len(words) always fit one 64-bit key.
    window = ids[:n]
    for k in range(1, size):
        _, window = np.unique(window * len(seen) + ids[k : k + n], return_inverse=True)
    counts = np.bincount(window)
    if len(counts) == n:
        return 0
    starts = np.flatnonzero(counts[window] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def text_counts(text: bytes) -> tuple[int, ...]:
    """The counts named by ``STAT_FIELDS`` for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    size = len(text)
    return (
        len(words),
        len(text.translate(None, _SPACES + _CONTINUATION)),
        size - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(set(words)),
        size - len(text.translate(None, _UPPER)),
        size - len(text.translate(None, _DIGITS)),
        text.count(b"!"),
        len(lines),
    )


def _stats_of(texts: pa.Array) -> pa.Array:
    rows = np.array([text_counts(t) for t in as_bytes(texts)], np.int64).reshape(-1, len(STAT_FIELDS))
    return pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(len(STAT_FIELDS))], STAT_FIELDS)


def text_stats(text: Column | str) -> Column:
    """Struct of the counts in ``STAT_FIELDS`` for each text; a null text counts as empty."""
    return arrow_udf(_stats_of, "struct<" + ",".join(f"{f}:bigint" for f in STAT_FIELDS) + ">")(text)
