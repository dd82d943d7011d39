"""Token counts of whole texts, for ``.model`` and ``.json`` tokenizer files.

Texts are encoded in batches of about equal bytes and only the lengths leave the task.  A
long text is cut before a single space between two letters: no token of these tokenizers
reaches across such a place, so the counts of the parts add up to that of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitpanel.llm.words import by_bytes

PART_CHARS, BATCH_CHARS, SLICE_BYTES = 1 << 15, 1 << 18, 8 << 20
_SAFE = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")


def safe_parts(text: str, most: int = PART_CHARS) -> Iterator[tuple[str, bool]]:
    """Parts of at least ``most`` characters, and whether a space was left out before the part."""
    at, cut = 0, False
    while len(text) - at > most and (place := _SAFE.search(text, at + most)):
        yield text[at:place.start()], cut
        at, cut = place.end(), True
    yield text[at:], cut


@lru_cache(maxsize=2)
def _counter(model: bytes, kind: str):
    """Function from parts to their numbers of tokens, without special tokens."""
    if kind == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        # The library itself puts a space before each text, in place of the one left out.
        return lambda parts: [len(ids) for ids in pieces.encode([text for text, _ in parts], num_threads=1)]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.encode_special_tokens = True
    return lambda parts: [len(x.ids) for x in tokenizer.encode_batch([" " * cut + text for text, cut in parts], add_special_tokens=False)]


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 4096, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: (id, n_bytes, n_tokens, over_limit).

    ``tokenizer`` is the file of a SentencePiece model (``.model``) or of the ``tokenizers``
    library (``.json``), read on the driver.  A null text counts as empty.  Rows that repeat
    an id are counted one by one; other columns are ignored.
    """
    with open(tokenizer, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = os.path.splitext(tokenizer)[1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = _counter(model.value, kind)
        for part in by_bytes(batches, "text", SLICE_BYTES):
            totals, waiting, owners, size = np.zeros(part.num_rows, np.int64), [], [], 0
            for row, text in enumerate(part.column("text").to_pylist()):
                for piece in safe_parts(text or ""):
                    waiting.append(piece)
                    owners.append(row)
                    size += len(piece[0])
                    if size >= BATCH_CHARS:
                        np.add.at(totals, owners, counted(waiting))
                        waiting, owners, size = [], [], 0
            if waiting:
                np.add.at(totals, owners, counted(waiting))
            yield pa.record_batch([part.column("id"), part.column("n_bytes"), pa.array(totals)], names=["id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_column).alias("text"))
    counts = texts.mapInArrow(count, f"id {dict(docs.dtypes)[id_column]}, n_bytes long, n_tokens long")
    return counts.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
