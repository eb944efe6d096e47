"""Documents cut in three for training a model to fill in the middle.

A text is a row of units, by default lines. One match of the pattern
``(unit)*`` over the whole text keeps where every repetition ended, so the number
of units and both cuts are read off a single match. Cuts and form follow
from a hash of the document's id: they are the same on every run and machine.

A transformed text marks its parts, prefix and suffix first, middle last:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
* ``plain``: the text as it is, for empty texts, for texts that contain a mark,
  and for the share of documents that stay whole

``restore`` turns each form back into the exact text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.llm.arrow_rows import id_and_text, id_type, slices

#: A line with its end, or a last line without one.
LINE = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentage of documents to transform, and of these, the percentage with the suffix first.
TRANSFORMED = 100
SUFFIX_FIRST = 50
SEED = 7


def unit_ends(text: str, units: regex.Pattern) -> list[int]:
    """Where each unit of ``text`` ends; ``units`` captures one unit again and again."""
    found = units.fullmatch(text)
    if found is None:
        raise ValueError("the units do not cover the whole text")
    return found.ends(1)


def draws(seed: int, doc_id: object) -> list[int]:
    """Four numbers below 2^32 that depend on nothing but the seed and the document."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4]) for k in range(0, 16, 4)]


def transform(
    docs: DataFrame,
    unit: str = LINE,
    transformed: int = TRANSFORMED,
    suffix_first: int = SUFFIX_FIRST,
    seed: int = SEED,
) -> DataFrame:
    """Cut every whole text of ``docs`` (``doc_id``, ``text``) and move its middle to the end.

    Per row: ``doc_id``; ``n``, the units of the text; ``form``; ``prefix_chars`` and
    ``middle_chars`` in code points, missing where ``form`` is ``plain``; and ``output``.
    ``unit`` is a pattern without groups whose repetitions cover any text.

    A missing or empty text has no units and stays plain, a missing ``doc_id``
    stays missing and is drawn for as ``None``, rows that repeat an id are cut by the
    same draws, no rows give none, and other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = regex.compile(f"({unit})*+")
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ends = [0, *unit_ends(text, units)]
                n = len(ends) - 1
                one, two, whole, order = draws(seed, doc_id)
                marked = any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE))
                if not text or marked or whole % 100 >= transformed:
                    rows.append((n, "plain", None, None, text))
                    continue
                first, second = sorted((ends[one % (n + 1)], ends[two % (n + 1)]))
                prefix, middle, suffix = text[:first], text[first:second], text[second:]
                if order % 100 < suffix_first:
                    form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
                else:
                    form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
                rows.append((n, form, len(prefix), len(middle), output))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), OUTPUT.values(), strict=True)]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", *OUTPUT])

    schema = "n long, form string, prefix_chars long, middle_chars long, output string"
    return id_and_text(docs).mapInArrow(cut, f"doc_id {id_type(docs)}, {schema}")


OUTPUT = {
    "n": pa.int64(),
    "form": pa.string(),
    "prefix_chars": pa.int64(),
    "middle_chars": pa.int64(),
    "output": pa.string(),
}


def restore(output: Column, form: Column) -> Column:
    """The exact text from which ``transform`` made ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    in_order = F.when(form == "psm", F.array(parts[1], parts[3], parts[2]))
    in_order = in_order.otherwise(F.array(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(F.array_join(in_order, ""))
