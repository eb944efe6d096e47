"""Training text from the event logs of a chat service.

A service logs what happened, not what was said: answers arrive as streamed
pieces, users edit messages, answers are generated again. An event has

``conv_id``, ``turn``, ``message``
    the conversation, the place in it, and the message there; messages that
    share a turn follow each other by ``message``;
``seq``, ``kind``, ``text``, ``role``
    the order of the events and what each does. ``start`` begins the message
    with its role and first text, ``delta`` adds text, ``edit`` replaces the whole
    text, and ``regenerate`` drops it, to be streamed anew.

Events are partitioned by conversation and sorted; folding them in that order
holds one message at a time, so a conversation of any length streams through.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.arrow_rows import slices

HEAD = "### "
HEAD_END = ": "
TURN_END = "</turn>"
TRAINED_ROLE = "assistant"

#: What a text must not say by itself; a backslash goes before each.
_CONTROL = re.compile(r"\\|###|</turn>|: ")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_FORMATTED = re.compile(
    r"### (?P<role>(?:[^\\:]|\\.|:(?! ))*): (?P<text>(?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL
)


def escape(text: str) -> str:
    """``text`` with a backslash before everything that the template reads as a mark."""
    return _CONTROL.sub(lambda mark: "\\" + mark[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(role: str, text: str) -> str:
    """One turn in the template: ``### role: text</turn>`` and a line feed."""
    return f"{HEAD}{escape(role)}{HEAD_END}{escape(text)}{TURN_END}\n"


def parse(formatted: str) -> tuple[str, str]:
    """Role and text of a rendered turn."""
    turn = _FORMATTED.fullmatch(formatted)
    if not turn:
        raise ValueError("not a rendered turn")
    return unescape(turn["role"]), unescape(turn["text"])


def format_conversations(events: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """Fold ``events`` into final messages and render them, one row for each message.

    The rows are ``conv_id``; ``position`` in the conversation, from 0;
    ``formatted``; and ``loss_start`` and ``loss_end``, the code points of
    ``formatted`` to train on: the text of ``trained_role``, nothing elsewhere. A
    conversation's training text is its rows laid end to end; they come in
    that order, next to each other, in one partition.

    A missing text or role counts as empty, and so does a message that only a
    ``regenerate`` is left of. Events before a ``start``, of an unknown kind or
    repeated take effect as they come; a missing ``conv_id`` is a conversation
    of its own, a missing turn comes first. No events give no rows, and other
    columns are ignored.
    """
    key = ["conv_id", "turn", "message"]
    empty = F.lit("")
    logged = events.select(
        *(events[name] for name in key),
        events["seq"],
        events["kind"],
        F.coalesce(events["role"], empty).alias("role"),
        F.coalesce(events["text"], empty).alias("text"),
    )
    id_kind = events.schema["conv_id"].dataType.simpleString()

    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, role, parts, out = None, 0, "", [], []

        def finished() -> dict:
            text = "".join(parts)
            formatted = render(role, text)
            stop = len(formatted) - len(TURN_END) - 1
            start = stop - len(escape(text)) if role == trained_role else stop
            return {
                "conv_id": current[0],
                "position": position,
                "formatted": formatted,
                "loss_start": start,
                "loss_end": stop,
            }

        schema = None
        for batch in slices(batches):
            schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type), *OUTPUT])
            for *message, _, kind, its_role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if message != current:
                    if current is not None:
                        out.append(finished())
                        position = position + 1 if message[0] == current[0] else 0
                    current, role, parts = message, its_role, []
                if kind == "start":
                    role, parts = its_role, [text]
                elif kind == "delta":
                    parts.append(text)
                elif kind == "edit":
                    parts = [text]
                elif kind == "regenerate":
                    parts = []
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if current is not None:
            yield pa.RecordBatch.from_pylist([finished()], schema)

    return (
        logged.repartition("conv_id")
        .sortWithinPartitions(*key, "seq")
        .mapInArrow(
            folded,
            f"conv_id {id_kind}, position long, formatted string, loss_start long, loss_end long",
        )
    )


OUTPUT = [
    ("position", pa.int64()),
    ("formatted", pa.string()),
    ("loss_start", pa.int64()),
    ("loss_end", pa.int64()),
]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read rendered conversations back and sum up what each holds.

    ``formatted`` is the result of ``format_conversations``, whose rows stand in
    order. Per ``conv_id``: ``n_turns``; ``turns_sha256`` of every role, a line
    feed, its text and a line feed; ``loss_chars`` and ``loss_sha256`` of the text
    to train on, as it was before escaping; and ``formatted_chars``.
    """
    id_kind = formatted.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, out, current = None, [], None
        turns = loss = None
        for batch in slices(batches):
            schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type), *DIGEST])
            for conv_id, position, text, start, stop in zip(
                *(c.to_pylist() for c in batch.columns), strict=True
            ):
                if position == 0:
                    if current:
                        out.append(current | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()})
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                    current = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                role, said = parse(text)
                turns.update(f"{role}\n{said}\n".encode())
                trained = unescape(text[start:stop])
                loss.update(trained.encode())
                current["n_turns"] += 1
                current["loss_chars"] += len(trained)
                current["formatted_chars"] += len(text)
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if current:
            last = current | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}
            yield pa.RecordBatch.from_pylist([last], schema)

    return formatted.mapInArrow(
        read,
        f"conv_id {id_kind}, n_turns long, turns_sha256 string, loss_chars long, "
        "loss_sha256 string, formatted_chars long",
    )


DIGEST = [
    ("n_turns", pa.int64()),
    ("turns_sha256", pa.string()),
    ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()),
    ("formatted_chars", pa.int64()),
]
