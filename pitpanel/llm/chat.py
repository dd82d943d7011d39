"""Chat logs as events, folded into final messages and rendered with a loss mask.

A log is a table of events: conversation, sequence, kind, turn, role and text.  The kinds are
``message`` (a new message; null means the same), ``delta`` (streamed text, added to the message
of that turn), ``edit`` (replaces its text) and ``regenerate`` (drops the message and all after
it).  A conversation is sorted by sequence and folded from first to last event.

Rendered, a message is ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a line end.  Wherever a
role or text holds a control string of this or another common template, a backslash after its
first character breaks it; one more is added where some are there already.  So text can never end
or open a turn, and reading removes exactly what writing added.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
CONTROLS = (START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_REST = "|".join(re.escape(c[1:]) for c in CONTROLS)
_CONTROL = re.compile(rf"([<\[])(\\*)(?={_REST})")
_BROKEN = re.compile(rf"([<\[])\\(\\*)(?={_REST})")
_TURN = re.compile(rf"{re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}\n", re.S)


class Message(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _BROKEN.sub(r"\1\2", text)


def fold(events: Iterable[tuple]) -> list[Message]:
    """Final messages of one conversation from its events (kind, turn, role, text) in order.

    A delta, edit or regeneration speaks of the latest message of its turn; a delta without one
    opens it, an edit or regeneration without one does nothing.  Null roles and texts are empty.
    """
    messages: list[list] = []  # turn, role, pieces of text
    for kind, turn, role, text in events:
        at = next((k for k in range(len(messages) - 1, -1, -1) if messages[k][0] == turn), None) if kind not in (None, "message") else None
        if kind in (None, "message") or kind == "delta" and at is None:
            messages.append([turn, role or "", [text or ""]])
        elif at is None:
            continue
        elif kind == "delta":
            messages[at][2].append(text or "")
        elif kind == "edit":
            messages[at][2] = [text or ""]
        elif kind == "regenerate":
            del messages[at:]
        else:
            raise ValueError(f"unknown kind of event: {kind!r}")
    return [Message(role, "".join(pieces)) for _, role, pieces in messages]


def render(messages: Iterable[Message], learned: str = "assistant") -> tuple[str, list[int], list[int]]:
    """Formatted text, and the first and end positions of the texts that count for the loss."""
    parts, firsts, ends, size = [], [], [], 0
    for role, text in messages:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        if role == learned:
            firsts.append(size + len(head))
            ends.append(size + len(head) + len(body))
        parts += [head, body, f"{END}\n"]
        size += len(head) + len(body) + len(END) + 1
    return "".join(parts), firsts, ends


def read_back(formatted: str) -> list[Message]:
    """Messages of a formatted text."""
    return [Message(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def formatted_chats(log: DataFrame) -> DataFrame:
    """One row per conversation: (conv_id, formatted, loss_starts, loss_ends), positions in characters.

    ``log`` has conv_id, turn, role and text, and may have ``seq`` (else the turn) and ``kind`` (else
    all are messages); other columns are ignored.  Events that share a sequence number come by role,
    then text, and rows that repeat another one count again; null sequence numbers come first.  Rows
    without a conv_id form one conversation.  Conversations are dealt to tasks by id and read in order,
    one at a time, so a task holds only the conversation at hand.
    """
    known = {c: F.col(c) if c in log.columns else d for c, d in (("seq", F.col("turn")), ("kind", F.lit(None).cast("string")))}
    events = log.select("conv_id", known["seq"].alias("seq"), known["kind"].alias("kind"), "turn", "role", "text")
    events = events.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "role", "text")

    def chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "kind", "turn", "role", "text")))

        def batch(found):
            return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*found), types)], names=names)

        names, types = ["conv_id", "formatted", "loss_starts", "loss_ends"], [id_type, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        found, size = [], 0
        for conv_id, events_of_one in groupby(rows(), key=lambda r: r[0]):
            found.append((conv_id, *render(fold(r[1:] for r in events_of_one))))
            size += len(found[-1][1])
            if size > 4 << 20:
                yield batch(found)
                found, size = [], 0
        if found:
            yield batch(found)

    id_type = to_arrow_type(log.schema["conv_id"].dataType)
    return events.mapInArrow(chats, f"conv_id {dict(log.dtypes)['conv_id']}, formatted string, loss_starts array<bigint>, loss_ends array<bigint>")


def chat_digests(chats: DataFrame) -> DataFrame:
    """What the formatted texts say when read back: turns, and all text under the loss mask, as digests."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, firsts, ends in zip(*(batch.column(c).to_pylist() for c in ("formatted", "loss_starts", "loss_ends"))):
                turns = read_back(text)
                learned = "".join(unescape(text[a:b]) for a, b in zip(firsts, ends))
                found.append((len(turns), _sha256("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned), _sha256(learned), len(text)))
            if found:
                yield pa.record_batch([batch.column("conv_id"), *map(pa.array, zip(*found))], names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return chats.mapInArrow(digests, f"conv_id {dict(chats.dtypes)['conv_id']}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
