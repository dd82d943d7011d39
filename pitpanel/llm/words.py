"""Words of whole texts as 64-bit hashes, computed over byte buffers with NumPy.

A word is a maximal run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
Those bytes never occur inside a longer UTF-8 character, so texts are cut as bytes.
The hash of a word is a polynomial of random byte codes, taken from one running
sum over the buffer, followed by a mixing step; two different words share a
hash with a chance of about 2**-56.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
_SEPARATOR = re.compile(rb"[\x20\x09-\x0D]")
_CHUNK = 1 << 17
_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNSTEP = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * _STEP)
_INSIDE = np.ones(256, np.int8)
_INSIDE[[9, 10, 11, 12, 13, 32]] = 0


def _powers(base: np.uint64, n: int, known: dict = {}) -> np.ndarray:
    """base**0 .. base**(n-1); kept between calls, as every chunk needs them."""
    if len(known.get(base, ())) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        known[base] = np.multiply.accumulate(steps)
    return known[base][:n]


def _hash_chunk(b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(b) + 2, np.int8)
    inside[1:-1] = _INSIDE[b]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(b) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[b] * _powers(_STEP, len(b)), out=total[1:])
    codes = (total[ends] - total[starts]) * _powers(_UNSTEP, len(b))[starts]
    return mixed(codes), starts


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word of ``data``, in chunks cut between words."""
    hashes, starts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = min(len(data), at + _CHUNK)
        if end < len(data):
            cut = _SEPARATOR.search(data, end)
            end = cut.start() if cut else len(data)
        h, s = _hash_chunk(np.frombuffer(data, np.uint8, end - at, at))
        hashes.append(h)
        starts.append(s + at)
        at = end
    return np.concatenate(hashes), np.concatenate(starts)


def hashed_texts(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, and the bounds of each text among them.

    Text ``i`` has the words ``bounds[i]:bounds[i + 1]``; a null text has none.
    """
    parts = [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]
    firsts = np.cumsum([0] + [len(t) + 1 for t in parts])
    data = b"\n".join(parts)
    hashes, starts = word_hashes(data.lower() if lower else data)
    return hashes, np.searchsorted(starts, firsts)


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``most`` bytes, one text at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; shorter by ``length - 1``."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * _STEP + hashes[k:k + n]
    return mixed(out)
