"""SentencePiece BPE encoding by prefixes, and decoding.

The BPE encoding of a text has this property: the encoding of each prefix of it ends in
one token that is unique, and what comes before that token is the encoding of the shorter
prefix.  So it is enough to store the last token of each prefix.  An automaton lists all
pieces that end at a place; the last token is the one that fits the last token of the prefix
before it, that is, the pair stays as it is when its own text is merged.  The ids are then
read backwards from the end of the text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from pitpanel.llm.words import by_bytes

SPACE = "▁"
SLICE_BYTES = 4 << 20


class PieceEncoder:
    """Encoder for one SentencePiece model of type BPE with byte fallback."""

    REMEMBERED = 250_000

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        self.pieces = {i: self.library.id_to_piece(i) for i in ids if i not in special}
        self.ids = {p: i for i, p in self.pieces.items()}
        self.scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(self.library.is_byte(i) for i in self.bytes) or any(c not in self.ids for p in self.ids for c in p):
            raise ValueError("the model must have byte fallback and hold each character of its pieces")
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        # Where no piece has a space after another character, no token reaches across word starts.
        apart = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else r"(?s:.+)")
        self.fits, self.known, self.before = {}, {}, {}

    def _merged(self, text: str) -> list[str]:
        """Plain BPE: merge the pair with the best score, the leftmost of equals, until none is a piece."""
        parts = list(text)
        while True:
            best = max(((self.scores[p], -k) for k in range(len(parts) - 1) if (p := parts[k] + parts[k + 1]) in self.scores), default=None)
            if best is None:
                return parts
            k = -best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _fit(self, before: int, token: int) -> bool:
        """Do these tokens stay apart and whole?  ``before`` 0 stands for the text's start or an unknown character."""
        if len(self.fits) > 2 * self.REMEMBERED:
            self.fits.clear()
        parts = [self.pieces[i] for i in (before, token) if i]
        self.fits[before << 32 | token] = fit = self._merged("".join(parts)) == parts
        return fit

    def _encode(self, word: str) -> bytes:
        last, length, fits = [0] * (len(word) + 1), [1] * (len(word) + 1), self.fits
        for end, (token, n) in self.automaton.iter(word):
            end += 1
            if not last[end]:
                before = last[end - n]
                fit = fits.get(before << 32 | token)
                if fit or fit is None and self._fit(before, token):
                    last[end], length[end] = token, n
        ids, at = [], len(word)
        while at:
            ids.extend([last[at]] if last[at] else [self.bytes[b] for b in reversed(word[at - 1].encode())])
            at -= length[at]
        return array("i", ids[::-1]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of the text as the library gives them, without begin or end ids."""
        known, found = self.known, []
        for word in self.words.findall(self.library.normalize(text)):
            ids = known.get(word)
            if ids is None:
                ids = self.before.get(word) or self._encode(word)
                if len(word) < 64:
                    known[word] = ids
            found.append(ids)
        if len(known) > self.REMEMBERED:  # words not met again since the last time are forgotten
            self.before, self.known = known, {}
        return np.frombuffer(b"".join(found), np.int32)


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(maxsize=1)
def _library(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _read(docs: DataFrame, path: str):
    with open(path, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def _with(docs: DataFrame, column: str, kind: str, add) -> DataFrame:
    kept = [c for c in docs.columns if c != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in add(batches):
            yield pa.record_batch([*(part.column(c) for c in kept), values], names=[*kept, column])

    schema = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes if c in kept)
    return docs.mapInArrow(run, f"{schema}, `{column}` {kind}")


def encode_pieces(docs: DataFrame, model_path: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """``docs`` with the ids of each whole text in ``ids_column``, which replaces one of that name.

    ``model_path`` is read on the driver.  Null and empty texts have an empty list.
    """
    model = _read(docs, model_path)

    def add(batches):
        encoder = piece_encoder(model.value)
        for part in by_bytes(batches, text_column, SLICE_BYTES):
            ids = [encoder.encode(text or "") for text in part.column(text_column).to_pylist()]
            bounds = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            yield part, pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(ids)))

    return _with(docs, ids_column, "array<int>", add)


def decode_pieces(docs: DataFrame, model_path: str, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """``docs`` with the text of the ids in ``text_column``; null and empty lists give an empty text."""
    model = _read(docs, model_path)

    def add(batches):
        library = _library(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield part, pa.array([library.decode(ids) if ids else "" for ids in part.column(ids_column).to_pylist()], pa.string())

    return _with(docs, text_column, "string", add)
