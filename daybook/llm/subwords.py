"""SentencePiece encoding and decoding by best total piece score.

An Aho-Corasick automaton over the pieces reports, at each position, all
pieces that end there; each relaxes the best score of a segmentation up to
that position. One pass finds the best segmentation of a text.

The scores are those of the model. For a unigram model the result equals that
of its own encoder. A BPE model is encoded by merges instead, so its encoder
gives other pieces for the same text; decoding restores the text either way.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from daybook.llm.tables import documents

SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
_CACHED_WORDS = 600_000


@dataclass
class PieceCodec:
    """Encodes and decodes with the pieces, scores and normalisation of a SentencePiece model."""

    model: bytes
    words: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self) -> None:
        from sentencepiece import SentencePieceProcessor

        self.processor = p = SentencePieceProcessor(model_proto=self.model)
        numbers = range(p.get_piece_size())
        self.pieces = [p.id_to_piece(k) for k in numbers]
        self.bytes = {int(self.pieces[k][3:5], 16): k for k in numbers if p.is_byte(k)}
        plain = [k for k in numbers if not (p.is_byte(k) or p.is_control(k) or p.is_unknown(k) or p.is_unused(k))]
        self.automaton = ahocorasick.Automaton()
        for k in plain:
            self.automaton.add_word(self.pieces[k], (len(self.pieces[k]), p.get_score(k), k))
        self.automaton.make_automaton()
        self.letters = {self.pieces[k] for k in plain if len(self.pieces[k]) == 1}
        self.unknown_score = min((p.get_score(k) for k in plain), default=0.0) - _UNKNOWN_PENALTY
        # If pieces have spaces only at their start, no piece reaches into the next word.
        self.by_word = not any(SPACE in self.pieces[k].lstrip(SPACE) for k in plain)

    def segment(self, text: str) -> list[int]:
        """Piece numbers of the segmentation with the best total score; of equal ones, that with the longest last piece."""
        # best[k] is the score up to and including letter k; best[-1], the last entry, is that of the empty start.
        best = [float("-inf")] * len(text) + [0.0]
        came: list[tuple[int, float, int]] = [(1, 0.0, -1)] * len(text)
        for end, found in self._ends(text):
            size, gain, _ = found
            score = best[end - size] + gain
            if score > best[end]:
                best[end] = score
                came[end] = found
        ids, at = [], len(text)
        while at:
            size, _, piece = came[at - 1]
            if piece >= 0:
                ids.append(piece)
            elif self.bytes:
                ids += [self.bytes[b] for b in reversed(text[at - size : at].encode())]
            elif not ids or ids[-1] != self.processor.unk_id():
                ids.append(self.processor.unk_id())
            at -= size
        ids.reverse()
        return ids

    def _ends(self, text: str) -> Iterable[tuple[int, tuple[int, float, int]]]:
        """Pieces by their last position, longest first; letters that are no piece count as one, with a low score."""
        found = self.automaton.iter(text)
        if self.letters.issuperset(text):
            return found
        unknown = ((k, (1, self.unknown_score, -1)) for k, letter in enumerate(text) if letter not in self.letters)
        return sorted([*found, *unknown], key=lambda x: (x[0], -x[1][0]))

    def encode(self, text: str) -> np.ndarray:
        """Piece numbers of a text; each distinct word is segmented once."""
        normal = self.processor.normalize(text)
        if not self.by_word or SPACE * 2 in normal:
            return np.array([k for word in (_words(normal) if self.by_word else [normal]) for k in self.segment(word)], np.int32)
        first, *rest = normal.split(SPACE)
        if len(self.words) > _CACHED_WORDS:
            self.words.clear()
        for word in set(rest).difference(self.words):
            self.words[word] = array("i", self.segment(SPACE + word)).tobytes()
        start = np.array(self.segment(first), np.int32).tobytes()
        return np.frombuffer(start + b"".join(map(self.words.__getitem__, rest)), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The normalised text; byte pieces are joined, and unknown pieces become U+2047."""
        parts = self.parts
        text = b"".join([parts[k] for k in ids]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text

    @property
    def parts(self) -> list[bytes]:
        if not hasattr(self, "_parts"):
            p, of_byte = self.processor, {k: bytes([b]) for b, k in self.bytes.items()}
            self._parts = [of_byte.get(k) or (b"" if p.is_control(k) else " ⁇ ".encode() if p.is_unknown(k) else s.replace(SPACE, " ").encode()) for k, s in enumerate(self.pieces)]
        return self._parts


def _words(text: str) -> list[str]:
    """``text`` cut before each run of spaces."""
    first, *rest = text.split(SPACE)
    words, spaces = [first] if first else [], 1
    for k, word in enumerate(rest):
        if word or k == len(rest) - 1:
            words.append(SPACE * spaces + word)
            spaces = 1
        else:
            spaces += 1
    return words


@lru_cache(2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _encoded(texts: pa.Array, model: bytes) -> pa.Array:
    lists = [_codec(model).encode(t.as_py() or "") for t in texts]
    offsets = np.cumsum([0, *map(len, lists)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *lists])))


def _decoded(lists: pa.Array, model: bytes) -> pa.Array:
    return pa.array([_codec(model).decode(x.values.to_numpy(zero_copy_only=False).tolist()) if x.is_valid else None for x in lists], pa.string())


def encode_pieces(text: Column | str, model: bytes) -> Column:
    """Piece numbers of each text; none for null and empty texts."""

    def of(texts: pa.Array) -> pa.Array:
        return _encoded(texts, model)

    return arrow_udf(of, "array<int>")(text)


def decode_pieces(ids: Column | str, model: bytes) -> Column:
    """Text of each list of piece numbers; null lists give null."""

    def of(lists: pa.Array) -> pa.Array:
        return _decoded(lists, model)

    return arrow_udf(of, "string")(ids)


def encode_and_decode(text: Column | str, model: bytes) -> Column:
    """A struct of each text's ``piece_ids`` and the text ``decoded`` from them.

    Spark would run ``encode_pieces`` a second time for a ``decode_pieces`` of
    its result, if the query also returns the piece numbers.
    """

    def of(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, model)
        return pa.StructArray.from_arrays([ids, _decoded(ids, model)], ["piece_ids", "decoded"])

    return arrow_udf(of, "piece_ids array<int>, decoded string")(text)


def encoded_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece numbers of every text and the text they decode to: id, piece_ids, decoded. Repeated rows are all listed."""
    return docs.select(F.col(id_col), encode_and_decode(text_col, model).alias("encoded")).select(id_col, "encoded.piece_ids", "encoded.decoded")


def default_model() -> bytes:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piece numbers and the digest of its decoded text."""
    encoded = encoded_documents(documents(spark, tables_dir), default_model())
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), F.sha2("decoded", 256).alias("decoded_sha256"))
