"""Credentials in source code, configuration and prose.

Two looks at every text:

* Shapes: fixed patterns for assignments to names such as ``password``, for
  cloud access keys, and for long hexadecimal strings.
* Assignments: a small lexer reads ``name = value`` pairs in the syntax that
  programs, JSON, YAML, shell and property files share. Constants are carried to
  the names they are assigned to, sums of strings included, and each literal is
  scored by the most sensitive name it reaches and by how random it looks. That
  finds ``x = "..."`` where a later line says ``db_password = x``.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.arrow_rows import id_and_text, id_type, slices


class Span(NamedTuple):
    """A secret's kind and place in code points, ``end`` excluded."""

    kind: str
    start: int
    end: int


#: Kinds in the order in which spans that begin together are listed.
KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: A run of 32 or more; shorter runs cannot hide one.
HEX = re.compile(r"[0-9a-f]{32,}")
SHORTEST_VALUE = 8
SHORTEST_ACCESS_KEY = 16

#: A name, optionally quoted, an assignment sign, and the first part of the value.
_PAIR = re.compile(
    r"""(?P<quote>["']?)(?P<name>[A-Za-z_][A-Za-z0-9_.-]{0,99})(?P=quote)[\x20\t]*+(?:=>|:=|=(?!=)|:)[\x20\t]*+"""
    r"""(?=["'A-Za-z_0-9])"""
)
_PART = re.compile(r""""([^"\n]*)"|'([^'\n]*)'|([A-Za-z0-9_+/=.-]+)""")
_PLUS = re.compile(r"[\x20\t]*+\+[\x20\t]*+")

#: How much a word in a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "credential": 0.9,
    "credentials": 0.9, "token": 0.8, "apikey": 1.0, "privatekey": 1.0, "auth": 0.6, "key": 0.6,
}
#: Words that make the value of a sensitive name harmless: token_count, key_file.
HARMLESS = {"count", "file", "id", "length", "limit", "name", "path", "public", "size", "type", "url"}
LEAST_SCORE = 0.5
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def name_score(name: str) -> float:
    """How sensitive a name is, from 0 to 1."""
    words = [word.lower() for word in _WORDS.findall(name)]
    if HARMLESS.intersection(words):
        return 0.0
    joined = [a + b for a, b in zip(words, words[1:], strict=False)]
    return max((SENSITIVE.get(word, 0.0) for word in words + joined), default=0.0)


class _Value:
    """What a name stands for: a literal, or the values that it was put together from.

    Values are shared, not copied, so a text that grows line by line takes no more
    memory than its lines. ``characters`` counts those of the whole value.
    """

    __slots__ = ("characters", "parts", "reported", "span")

    def __init__(self, characters: Counter, parts: list[_Value], span: tuple[int, int] | None = None):
        self.characters, self.parts, self.span, self.reported = characters, parts, span, False

    def report(self) -> Iterator[tuple[int, int]]:
        """The literals of this value that no sensitive name has reached before."""
        waiting = [self]
        while waiting:
            value = waiting.pop()
            if not value.reported:
                value.reported = True
                waiting += value.parts
                if value.span:
                    yield value.span


def _joined(values: list[_Value]) -> _Value:
    """The sum of some values, in which each counts once."""
    distinct = list({id(value): value for value in values}.values())
    if len(distinct) == 1:
        return distinct[0]
    characters: Counter = Counter()
    for value in distinct:
        characters.update(value.characters)
    return _Value(characters, distinct)


def randomness(characters: Counter) -> float:
    """How much a value with these characters looks like a credential, from 0 to 1.

    A value with a space, a short one and a plain word score 0; others by their
    bits per character, 3 or more being full marks.
    """
    length, distinct = characters.total(), "".join(characters)
    if length < SHORTEST_VALUE or " " in characters or distinct.isalpha() and distinct.islower():
        return 0.0
    bits = -sum(n / length * math.log2(n / length) for n in characters.values())
    return min(1.0, bits / 3)


def literals(text: str) -> list[Span]:
    """String literals that reach a sensitive name through assignments."""
    constants: dict[str, _Value] = {}
    found: list[tuple[int, int]] = []
    for pair in _PAIR.finditer(text):
        values, at = [], pair.end()
        while part := _PART.match(text, at):
            group = part.lastindex
            quoted, value = group < 3, part[group]
            if not quoted and value in constants:
                values.append(constants[value])
            elif value and (quoted or not value.isalpha()):
                values.append(_Value(Counter(value), [], part.span(group)))
            if not (plus := _PLUS.match(text, part.end())):
                break
            at = plus.end()
        value = constants[pair["name"]] = _joined(values)
        score = name_score(pair["name"])
        if score and not value.reported and score * randomness(value.characters) >= LEAST_SCORE:
            found += value.report()
    return [Span("literal", a, b) for a, b in found]


def _uncovered(spans: list[Span], covers: list[Span]) -> list[Span]:
    """The ``spans`` that lie in none of the ``covers``."""
    covers = sorted(covers, key=lambda span: span.start)
    kept, at, reach = [], 0, -1
    for span in sorted(spans, key=lambda span: span.start):
        while at < len(covers) and covers[at].start <= span.start:
            reach = max(reach, covers[at].end)
            at += 1
        if span.end > reach:
            kept.append(span)
    return kept


def find_secrets(text: str) -> list[Span]:
    """All secrets of a text by start and kind; literals inside another secret are left out."""
    spans = [
        Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_VALUE
    ]
    if "AKIA" in text:
        spans += [
            Span("access", *m.span())
            for m in ACCESS.finditer(text)
            if len(m[0]) >= SHORTEST_ACCESS_KEY
        ]
    spans += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        spans += _uncovered(literals(text), spans)
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def scan(docs: DataFrame) -> DataFrame:
    """Secrets of every whole text of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``spans``.

    ``spans`` is an array of ``kind``, ``start`` and ``end``, empty where
    nothing is found. A missing or empty text has no secrets, a missing
    ``doc_id`` stays missing, repeated rows are scanned again, and other
    columns are ignored.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in slices(batches):
            spans = [
                [span._asdict() for span in find_secrets(text)]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "spans": pa.array(spans, pa.list_(kind))}
            )

    schema = f"doc_id {id_type(docs)}, spans array<struct<kind: string, start: long, end: long>>"
    return id_and_text(docs).mapInArrow(scanned, schema)


def redact_text(text: str, mark: str) -> str:
    """``text`` with each stretch of secrets replaced by ``mark``."""
    kept, at = [], 0
    for span in find_secrets(text):
        if span.start >= at:
            kept += [text[at : span.start], mark]
        at = max(at, span.end)
    return "".join([*kept, text[at:]]) if kept else text


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``.

    All columns and rows stay as they are otherwise, missing texts too; a
    column ``n_chars`` gets the new length.
    """
    place = docs.columns.index("text")

    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text and redact_text(text, mark) for text in batch.column(place).to_pylist()]
            field = batch.schema.field(place)
            yield batch.set_column(place, field, pa.array(texts, field.type))

    clean = docs.mapInArrow(redacted, docs.schema)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.length("text").cast(kind))
    return clean
