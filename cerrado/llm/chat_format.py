"""Chat transcripts from an event log, rendered for training.

A conversation is a log of events: started messages, streamed pieces, edits, regenerations and
deletions. The events are sorted by sequence number and folded into final messages, which are
rendered with turn markers. Control strings inside a text are escaped, so a rendered
conversation can be read back exactly and no text can open or close a turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that this or other common templates read as control tokens.
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_OPENS = re.compile("|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL))


def escape(text: str) -> str:
    """Double each backslash and put one after the first character of a control string."""
    return _OPENS.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def escape_role(role: str) -> str:
    """Escape a role; a line break would end its line and becomes ``\\n``."""
    return escape(role).replace("\n", "\\n")


def unescape_role(role: str) -> str:
    """Undo :func:`escape_role`. No control string has ``n`` as its second character."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


def fold(events: Iterable[tuple]) -> list[tuple[str, str]]:
    """Final (role, text) of each message from (message, kind, role, text) events, in the order they were started.

    ``start`` opens a message (again: with an empty text), ``delta`` adds to its text, ``edit``
    replaces it, ``regenerate`` empties it, ``delete`` removes the message. An event for a message
    not started opens it with the event's role. Events of other kinds change nothing.
    """
    messages: dict[int, list] = {}
    for key, kind, role, text in events:
        if kind == "delete":
            messages.pop(key, None)
            continue
        message = messages.setdefault(key, [role or "", []])
        if kind == "delta":
            message[1].append(text or "")
        elif kind in ("start", "edit", "regenerate"):
            message[1] = [text or ""] if kind == "edit" else []
    return [(role, "".join(parts)) for role, parts in messages.values()]


def render(messages: Iterable[tuple[str, str]], learnt: str = "assistant") -> tuple[str, list[dict]]:
    """The formatted conversation, and the spans of code points that a model learns from."""
    parts, at, mask = [], 0, []
    for role, text in messages:
        head, body = f"{START}{escape_role(role)}\n", escape(text)
        if role == learnt:
            mask.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts.append(f"{head}{body}{END}\n")
        at += len(parts[-1])
    return "".join(parts), mask


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = (turn.removeprefix(START).split("\n", 1) for turn in formatted.split(f"{END}\n")[:-1])
    return [(unescape_role(role), unescape(text)) for role, text in turns]


def format_conversations(events: DataFrame) -> DataFrame:
    """Render each conversation of an event log: ``conv_id``, ``formatted`` and ``loss_mask``.

    ``events`` has ``conv_id``, ``seq``, ``message``, ``kind``, ``role`` and ``text``; further columns
    are ignored. Events with equal ``seq`` are taken in the order of their other fields. A null text
    is empty, and events without a ``conv_id`` form one conversation. A conversation becomes one
    row, so its events meet in one task; the longest conversation sets the memory a task needs.
    """
    event = F.struct("seq", "message", "kind", "role", "text")
    logs = events.groupBy("conv_id").agg(F.sort_array(F.collect_list(event)).alias("events"))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, masks = [], []
            logs = batch.column("events")
            event = logs.flatten()
            events = zip(*(event.field(name).to_pylist() for name in ("message", "kind", "role", "text")))
            for length in logs.value_lengths().to_pylist():
                text, mask = render(fold(islice(events, length)))
                texts.append(text)
                masks.append(mask)
            mask_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            columns = [batch.column("conv_id").cast(pa.int64()), pa.array(texts, pa.string()), pa.array(masks, mask_type)]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "formatted", "loss_mask"])

    return logs.mapInArrow(formatted, "conv_id long, formatted string, loss_mask array<struct<start:int,end:int>>")
