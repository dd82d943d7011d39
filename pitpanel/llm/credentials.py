"""Secrets in texts: fixed patterns, and a linear-chain conditional random field for the rest.

The patterns find keyword assignments, access key ids and long hex strings.  What they find in a
bounded sample of documents also teaches the field to tag tokens as outside, begin or inside of a
secret, by the token's shape, the words around it and how the whole text looks.  Words are left out
of half the training examples, so that the field also finds secrets behind words it has never seen.
Most tokens are so clearly outside that no neighbour could change that; the Viterbi search for the
best tags runs over the stretches between them, which gives the same tags as one over the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitpanel.llm.words import by_bytes, word_hashes

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": (re.compile(ASSIGN, re.IGNORECASE | re.ASCII), 2, 6), "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20), "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24)}
ANY_PATTERN = rf"(?i:{ASSIGN})|AKIA[A-Z0-9]{{16}}|[0-9a-f]{{24}}"
TAGGED = "tagged"
SPANS = "array<struct<kind:string,start:int,end:int>>"

OUTSIDE, BEGIN, INSIDE = range(3)
WORD_SLOTS = 1 << 14
# The features of a token: its word and three around it, its length, how letters and digits alternate in it,
# its letter case, and its file.  The words may be left out in training.
_FIRST = np.cumsum([1, *[WORD_SLOTS] * 4, 8, 20, 4, 16])
_WORDS, _ALTERNATION = 4, 5
_TOKEN = np.array([b > 127 or chr(b).isalnum() or chr(b) in "+/_.-" for b in range(256)])
_AS_TOKENS = bytes(b if _TOKEN[b] else 32 for b in range(256))
_DIGIT, _UPPER, _LOWER = (np.array([b < 128 and f(chr(b)) for b in range(256)]) for f in (str.isdigit, str.isupper, str.islower))
SLICE_BYTES, WINDOW = 2 << 20, 31


def pattern_spans(text: str) -> list[tuple[int, int, str, int]]:
    """Start, end, kind and start of the secret itself of all pattern matches, by start, then kind as listed above."""
    found = [(m.start(), k, m.end(), kind, m.start(group)) for k, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(start, end, kind, inner) for start, _, end, kind, inner in sorted(found)]


@dataclass
class Tokens:
    """Tokens of several texts in a row, with offsets in characters of their own text."""

    features: np.ndarray  # a row of places in the weight table for each token
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray    # text i has the tokens bounds[i]:bounds[i + 1]

    @classmethod
    def of(cls, texts: list[bytes]) -> Tokens:
        data = b"\n".join(texts)
        spaced = data.translate(_AS_TOKENS)
        hashes, starts = word_hashes(spaced.lower())
        raw = np.frombuffer(b"\n" + data + b"\n", np.uint8)
        inside = _TOKEN[raw]
        ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
        firsts = np.cumsum([0] + [len(t) + 1 for t in texts])
        bounds = np.searchsorted(starts, firsts)

        def total(held: np.ndarray) -> np.ndarray:
            return np.concatenate([[0], np.cumsum(held, dtype=np.int32)])

        digit, raw = _DIGIT[raw[1:-1]], raw[1:-1]
        digits, uppers, lowers, characters = map(total, (digit, _UPPER[raw], _LOWER[raw], raw & 0xC0 != 0x80))
        switches = total(np.diff(digit, prepend=False) != 0)
        size, n_digits = ends - starts, digits[ends] - digits[starts]
        mixed = np.digitize(switches[ends] - switches[np.minimum(starts + 1, ends)], [1, 2, 4])
        share = np.select([n_digits == 0, 4 * n_digits < size, 5 * n_digits < 3 * size, n_digits < size], [0, 1, 2, 3], 4)
        length = np.digitize(size, [4, 8, 12, 16, 20, 24, 40])
        case = 2 * (uppers[ends] > uppers[starts]) + (lowers[ends] > lowers[starts])

        doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
        chars = np.maximum(np.diff(firsts), 2) - 1
        marks = np.array([t.count(b"=") + t.count(b"{") + t.count(b";") for t in texts])
        files = np.digitize((digits[firsts[1:] - 1] - digits[firsts[:-1]]) / chars, [0.01, 0.05, 0.2]) * 4 + np.digitize(marks / chars, [0.001, 0.005, 0.02])

        slots, near = (hashes % np.uint64(WORD_SLOTS)).astype(np.int32), []
        for step in (0, 1, 2, -1):
            # Word of the token `step` places before, within the same text.
            other = np.roll(slots, step)
            other[np.roll(doc, step) != doc] = 0
            near.append(other + _FIRST[len(near)])
        rest = [column + first for column, first in zip((length, 5 * mixed + share, case, files[doc]), _FIRST[4:])]
        features = np.stack([*near, *rest], axis=1).astype(np.int32)
        at = characters[firsts[:-1]][doc]
        return cls(features, characters[starts] - at, characters[ends] - at, bounds)


class TagField:
    """Weights of the conditional random field: one row for each feature, and one for each pair of tags."""

    def __init__(self, features: np.ndarray, tags: np.ndarray, epochs: int = 60, seed: int = 0):
        """Learn from windows of tokens; places without a token have the feature 0 throughout."""
        rng = np.random.default_rng(seed)
        self.weights, self.pairs = np.zeros((_FIRST[-1], 3)), np.zeros((3, 3))
        held, truth = features[:, :, 0] > 0, np.eye(3)[tags]
        follows = np.einsum("wti,wtj->ij", np.pad(truth, ((0, 0), (1, 0), (0, 0)), constant_values=0), np.pad(truth, ((0, 0), (0, 1), (0, 0)), constant_values=0))
        follows[OUTSIDE] += truth[:, 0].sum(0)
        follows[:, OUTSIDE] += truth[:, -1].sum(0)
        paces = [0 * self.weights, 0 * self.pairs]
        for _ in range(epochs):
            seen = features.copy()
            seen[rng.random(len(seen)) < 0.5, :, :_WORDS] = 0
            tag, pair = self._expected(seen, held)
            error = ((truth - tag) * held[:, :, None]).reshape(-1, 3)
            places = seen.reshape(len(error), -1)
            slope = np.stack([np.bincount(places.ravel(), np.repeat(error[:, k], places.shape[1]), len(self.weights)) for k in range(3)], axis=1)
            slope[0] = 0
            for w, g, pace in zip((self.weights, self.pairs), (slope, follows - pair), paces):
                pace *= 0.9
                pace += 0.03 * (g / len(seen) - 1e-4 * w)
                w += pace

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Score of each tag for each token by its features alone."""
        total = np.zeros((*features.shape[:-1], 3))
        for k in range(features.shape[-1]):
            total += self.weights[features[..., k]]
        return total

    def _expected(self, features: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each tag at each place, and expected number of pairs of tags, by forward and backward sums.

        Before and after a window all is outside.
        """
        e = self.emissions(features)
        e[~held] = [0, -30, -30]
        e, pairs = np.exp(e - e.max(-1, keepdims=True)), np.exp(self.pairs)
        ahead, back, n = np.empty_like(e), np.empty_like(e), e.shape[1]
        last = np.tile([1.0, 0, 0], (len(e), 1))
        for t in range(n):
            last = last @ pairs * e[:, t]
            ahead[:, t] = last = last / last.sum(1, keepdims=True)
        last = np.tile(pairs[:, OUTSIDE], (len(e), 1))
        for t in range(n - 1, -1, -1):
            back[:, t] = last / last.sum(1, keepdims=True)
            last = (back[:, t] * e[:, t]) @ pairs.T
        tag = ahead * back
        tag /= tag.sum(-1, keepdims=True)
        both = ahead[:, :-1, :, None] * pairs * (e * back)[:, 1:, None, :]
        total = (both / both.sum((-1, -2), keepdims=True)).sum((0, 1))
        total[OUTSIDE] += tag[:, 0].sum(0)
        total[:, OUTSIDE] += tag[:, -1].sum(0)
        return tag, total

    def tags(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The likeliest tags of the tokens of several texts."""
        e = self.emissions(features)
        tags = np.zeros(len(e), np.int8)
        # No pair of tags can outweigh a lead above this.
        unsure = e[:, 1:].max(1, initial=-np.inf) + 2 * np.ptp(self.pairs) >= e[:, OUTSIDE]
        places = np.flatnonzero(unsure)
        if not len(places):
            return tags
        text = np.searchsorted(bounds, places, "right")
        firsts = np.flatnonzero((np.diff(places, prepend=-2) > 1) | (np.diff(text, prepend=-1) != 0))
        sizes = np.diff(firsts, append=len(places))
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = places[firsts[order]], sizes[order]
        back, score = np.zeros((len(e), 3), np.int8), self.pairs[OUTSIDE] + e[starts]
        for t in range(1, sizes[0]):
            n = np.searchsorted(-sizes, -t)
            ways = score[:n, :, None] + self.pairs
            back[starts[:n] + t] = ways.argmax(1)
            score[:n] = ways.max(1) + e[starts[:n] + t]
        tag = (score + self.pairs[:, OUTSIDE]).argmax(1)
        for t in range(sizes[0] - 1, -1, -1):
            n = np.searchsorted(-sizes, -t)
            tags[starts[:n] + t] = tag[:n]
            tag[:n] = back[starts[:n] + t, tag[:n]]
        return tags


def _texts(part: pa.RecordBatch, column: str) -> tuple[list[bytes], list[list]]:
    """Texts of a batch as bytes, null as empty, and the pattern matches of each."""
    texts = pc.fill_null(part.column(column), "")
    likely = pc.match_substring_regex(texts, ANY_PATTERN).to_pylist()
    return texts.cast(pa.large_binary()).to_pylist(), [pattern_spans(t.as_py()) if hit else [] for t, hit in zip(texts, likely)]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of tokens with their tags: one around each pattern match, one around some number of every other text."""
    for part in by_bytes(batches, "text", SLICE_BYTES):
        texts, matches = _texts(part, "text")
        tokens = Tokens.of(texts)
        known, windows = np.zeros(len(tokens.starts), np.int8), []
        for k, spans in enumerate(matches):
            a, b = tokens.bounds[k:k + 2]
            for _, end, _, inner in spans:
                own = np.arange(a + np.searchsorted(tokens.ends[a:b], inner, "right"), a + np.searchsorted(tokens.starts[a:b], end))
                known[own] = INSIDE
                known[own[:1]] = BEGIN
                windows += [(k, own[0], True)] * len(own[:1])
            if not spans and a < b:
                digits = a + np.flatnonzero((tokens.features[a:b, _ALTERNATION] - _FIRST[_ALTERNATION]) % 5)
                choice = digits if len(digits) else np.arange(a, b)
                windows.append((k, choice[len(texts[k]) % len(choice)], False))
        rows = []
        for k, centre, secret in windows:
            place = np.arange(centre - WINDOW // 2, centre + WINDOW // 2 + 1)
            held = (place >= tokens.bounds[k]) & (place < tokens.bounds[k + 1])
            place = np.where(held, place, 0)
            rows.append((secret, (tokens.features[place] * held[:, None]).tobytes(), (known[place] * held).tobytes()))
        secret, features, tags = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch([pa.array(secret, pa.bool_()), pa.array(features, pa.binary()), pa.array(tags, pa.binary())], names=["secret", "features", "tags"])


def fit_secret_tagger(docs: DataFrame, most_docs: int = 50_000, most_examples: int = 2000, id_column: str = "doc_id", text_column: str = "text") -> TagField | None:
    """A field that learned from the pattern matches in about ``most_docs`` documents.

    The driver gets at most ``most_examples`` windows with a match and as many without.  Without any match there
    is nothing to learn, and the result is None.
    """
    share = min(1.0, most_docs / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < share * 1_000_000).select(F.col(text_column).alias("text"))
    found = sample.mapInArrow(_examples, "secret boolean, features binary, tags binary")
    order = [F.xxhash64("features"), "features", "tags"]
    rows = [r for secret in (True, False) for r in found.where(F.col("secret") == secret).orderBy(*order).limit(most_examples).collect()]
    if not rows or not rows[0].secret:
        return None
    features = np.stack([np.frombuffer(r.features, np.int32).reshape(WINDOW, -1) for r in rows])
    return TagField(features, np.stack([np.frombuffer(r.tags, np.int8) for r in rows]))


def _tagged(tokens: Tokens, tags: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text number, start and end of each run of tokens tagged as one secret."""
    places = np.flatnonzero(tags)
    text = np.searchsorted(tokens.bounds, places, "right") - 1
    new = (tags[places] == BEGIN) | (np.diff(places, prepend=-2) > 1) | (np.diff(text, prepend=-1) != 0)
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(places))[:len(firsts)] - 1
    yield from zip(text[firsts].tolist(), tokens.starts[places[firsts]].tolist(), tokens.ends[places[lasts]].tolist())


def found_secrets(docs: DataFrame, tagger: TagField | None, text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``secrets``: kind, start and end (exclusive, in characters) of each secret in the text.

    All pattern matches stay; what the field finds is added as kind 'tagged' where it overlaps none of them.
    Spans are in order of start, then kind.  Null and empty texts hold none.  An input column called ``secrets``
    is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kept = [c for c in docs.columns if c.lower() != "secrets"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, text_column, SLICE_BYTES):
            texts, matches = _texts(part, text_column)
            spans = [[(start, end, kind) for start, end, kind, _ in found] for found in matches]
            if shared.value:
                tokens = Tokens.of(texts)
                more = [[] for _ in texts]
                for k, start, end in _tagged(tokens, shared.value.tags(tokens.features, tokens.bounds)):
                    more[k].append((start, end, TAGGED))
                spans = [merged(base, new) for base, new in zip(spans, more)]
            rows = [[{"kind": kind, "start": start, "end": end} for start, end, kind in found] for found in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch([*(part.column(c) for c in kept), pa.array(rows, kind)], names=[*kept, "secrets"])

    schema = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes if c in kept)
    return docs.select(*kept).mapInArrow(scan, f"{schema}, secrets {SPANS}")


def merged(base: list[tuple[int, int, str]], new: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Spans of ``base``, and those of ``new`` that overlap none of them, by start; both come in order."""
    reach = np.maximum.accumulate([end for _, end, _ in base]) if base else np.zeros(0, int)
    starts = [start for start, *_ in base]
    free = [(s, e, kind) for s, e, kind in new if not (n := int(np.searchsorted(starts, e))) or reach[n - 1] <= s]
    return sorted(base + free, key=lambda span: span[0])
