"""Packing documents into training sequences of bounded length.

Each partition keeps a fixed number of open windows. A document goes into the
window where it leaves the least room; if it fits nowhere, the fullest window
is topped up with the start of it and sent out. What is open at the end of a
partition is merged, and the last rest is cut at powers of two, which need no
padding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.tables import documents

_TEXT_AT_ONCE = 1 << 23
_CACHED_WORDS = 1_000_000
_LONGEST_CACHED = 64
_ID_BYTES = 4
_WORDS_AT_ONCE = 2000

# Words with no other white space than the space before them can be encoded joined.
_SPACED_WORD = re.compile(r" \S+")
_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
# The apostrophe stays with the word before it, since some tokenizers keep "'s" there.
_ENDS_ALNUM = np.array([b < 128 and not chr(b).isalnum() and chr(b) != "'" for b in range(256)])
# First bytes of characters that are surely no white space; the four others also begin some wide spaces.
_NO_SPACE = np.array([not chr(b).isspace() if b < 128 else b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    The ids equal those of encoding the whole text, since tokens reach neither
    across the start of a space before a word nor from an ASCII letter or digit
    to the punctuation or space after it. Texts that spell out an added token
    are not cut. Ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = t = Tokenizer.from_str(tokenizer_json)
        # In byte-level vocabularies this letter stands for a space.
        self.spaced = np.array([(t.id_to_token(k) or "").startswith("Ġ") for k in range(t.get_vocab_size())])
        self.added = "|".join(re.escape(token.content) for token in t.get_added_tokens_decoder().values())
        self.words: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word; those that follow a space are joined, then cut at the ids that start with one."""
        found = [b""] * len(words)
        spaced, others = [], []
        for k, word in enumerate(words):
            (spaced if _SPACED_WORD.fullmatch(word) else others).append(k)
        for at in range(0, len(spaced), _WORDS_AT_ONCE):
            some = spaced[at : at + _WORDS_AT_ONCE]
            ids = self._encode(["".join([words[k] for k in some])])[0]
            starts = (np.flatnonzero(self.spaced[ids]) * _ID_BYTES).tolist()
            packed = ids.tobytes()
            for k, a, b in zip(some, starts, [*starts[1:], len(packed)]):
                found[k] = packed[a:b]
        for k, ids in zip(others, self._encode([words[k] for k in others])):
            found[k] = ids.tobytes()
        return found

    def _look_up(self, words: list[str]) -> list[bytes]:
        if len(self.words) > _CACHED_WORDS:
            self.words.clear()
        found = list(map(self.words.get, words))
        new = [k for k, ids in enumerate(found) if ids is None]
        for k, ids in zip(new, self._encode_words([words[k] for k in new])):
            found[k] = ids
            if len(words[k]) <= _LONGEST_CACHED:
                self.words[words[k]] = ids
        return found

    def _word_starts(self, texts: pa.LargeStringArray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Places in ``data``, the bytes of all texts, where a word or a text starts."""
        starts = np.zeros(len(data), bool)
        starts[:-1] = (data[:-1] == ord(" ")) & _NO_SPACE[data[1:]]
        filled = bounds[:-1][np.diff(bounds) > 0]
        starts[filled - 1] = False  # the last byte of a text, whatever the next one starts with
        starts[1:] |= _ALNUM[data[:-1]] & _ENDS_ALNUM[data[1:]]
        if self.added:
            for k in np.flatnonzero(pc.match_substring_regex(texts, self.added)):
                starts[bounds[k] : bounds[k + 1]] = False
        starts[filled] = True
        return np.flatnonzero(starts)

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        texts = pc.fill_null(pa.array(texts, pa.large_string()), "")
        _, bounds, content = texts.buffers()
        bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if not len(texts) or bounds[0] == bounds[-1]:
            return [b""] * len(texts)
        content = content.slice(bounds[0], bounds[-1] - bounds[0])
        bounds = bounds - bounds[0]
        starts = self._word_starts(texts, np.frombuffer(content, np.uint8), bounds)
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, bounds[-1])), content).dictionary_encode()
        ids = pa.array(self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(words.indices)
        _, ends, packed = ids.buffers()
        of_texts = np.frombuffer(ends, np.int64)[np.searchsorted(starts, bounds)]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(of_texts), packed]).to_pylist()


@lru_cache(1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that known words stay known."""
    return WordEncoder(tokenizer_json)


class Packer:
    """Places documents into windows of ``size`` ids; finished sequences gather in ``done``."""

    def __init__(self, size: int, open_windows: int, first_id: int):
        self.size, self.most, self.next_id = size, open_windows, first_id
        self.open: list[tuple[int, list[tuple]]] = []
        self.done: list[tuple] = []

    def _send(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.done.append((doc, start, len(ids) // _ID_BYTES, ids, total, self.next_id, offset))
            offset += len(ids) // _ID_BYTES
        self.next_id += 1

    def add(self, doc: object, ids: bytes) -> None:
        total, start = len(ids) // _ID_BYTES, 0
        piece = lambda a, b: (doc, a, ids[a * _ID_BYTES : b * _ID_BYTES], total)
        while total - start >= self.size:
            self._send([piece(start, start + self.size)])
            start += self.size
        while start < total:
            length = total - start
            fitting = [k for k, (used, _) in enumerate(self.open) if used + length <= self.size]
            if not fitting and len(self.open) < self.most:
                self.open.append((length, [piece(start, total)]))
                return
            at = max(fitting or range(len(self.open)), key=lambda k: self.open[k][0])
            used, pieces = self.open[at]
            cut = min(total, start + self.size - used)
            pieces.append(piece(start, cut))
            self.open[at] = (used + cut - start, pieces)
            start = cut
            if self.open[at][0] == self.size:
                self._send(self.open.pop(at)[1])

    def close(self) -> None:
        """Send what is open as full windows and a rest of powers of two."""
        left = sum(used for used, _ in self.open)
        queue = [p for _, pieces in self.open for p in pieces][::-1]
        self.open = []
        while left:
            room = size = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            sequence = []
            while room:
                doc, start, ids, total = queue.pop()
                take = min(room, len(ids) // _ID_BYTES)
                sequence.append((doc, start, ids[: take * _ID_BYTES], total))
                if take * _ID_BYTES < len(ids):
                    queue.append((doc, start + take, ids[take * _ID_BYTES :], total))
                room -= take
            self._send(sequence)
            left -= size


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of a batch, about eight million bytes of text at a time."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // _TEXT_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def pack_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", size: int = 1024, open_windows: int = 32, end_id: int = 0) -> DataFrame:
    """Pieces of documents in sequences of at most ``size`` ids.

    One row per piece: id, start (the document's ids before it), length, ids
    (little-endian unsigned 32-bit integers), doc_tokens, sequence_id, offset.
    Each document ends with ``end_id``, so null and empty texts are one id.
    Rows that repeat an id are packed as documents of their own. Sequences are
    full, but for fewer than ``size`` ids of each partition, which are in
    sequences of a power of two. An empty table gives no pieces.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)
    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    id_type = chosen.schema[0].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        packer = Packer(size, open_windows, TaskContext.get().partitionId() << 40)
        id_arrow = None

        def finished() -> pa.RecordBatch:
            columns = list(zip(*packer.done)) or [()] * len(names)
            packer.done = []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [id_arrow, *types])], names)

        for batch in batches:
            id_arrow = batch.schema.field(0).type
            for rows in _chunks(batch):
                for doc, encoded in zip(rows.column(0).to_pylist(), encoder.encode(rows.column(1))):
                    packer.add(doc, encoded + end)
                yield finished()
        packer.close()
        if packer.done:
            yield finished()

    pieces = chosen.mapInArrow(pack, f"doc {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
    return pieces.withColumnRenamed("doc", id_col)


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents, with a checksum in place of their ids."""
    pieces = pack_documents(documents(spark, tables_dir), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
