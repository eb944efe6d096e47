"""Packing of tokenised documents into sequences of a fixed length.

Harmonic packing sorts what is left of a document, after its full sequences
are cut off, into classes by reciprocal lengths: class k holds pieces longer
than capacity / (k + 1) and at most capacity / k, so exactly k of them fit
into one sequence. Each task fills the sequences of its own documents, class
by class, and never waits for another task.

A classic harmonic bin leaves its last gap empty. Here documents may be cut,
and the gap behind k pieces of class k is always shorter than the next piece
of that class, so the head of that piece closes the sequence without padding;
its rest goes to the class of its own length. What is left when a task ends
is laid end to end and cut at powers of two, the lengths that need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stagewise.llm import vocabulary
from stagewise.llm.arrow_rows import id_and_text, id_type, slices

CAPACITY = 4096
#: Pieces of at most capacity / CLASSES tokens share the last class, filled to the brim.
CLASSES = 32
END_ID = 2
#: Sequence numbers of a task start at its number times this.
SEQUENCES_PER_TASK = 1 << 33

ID_BYTES = 4
#: (document, first token in the document, ids, tokens of the whole document)
Piece = tuple[object, int, memoryview, int]


def _tokens(piece: Piece) -> int:
    return len(piece[2]) // ID_BYTES


def _cut(piece: Piece, tokens: int) -> tuple[Piece, Piece]:
    doc, start, ids, total = piece
    at = tokens * ID_BYTES
    return (doc, start, ids[:at], total), (doc, start + tokens, ids[at:], total)


class HarmonicPacker:
    """Turns documents into full sequences as they come; ``rest`` gives the others."""

    def __init__(self, capacity: int = CAPACITY, classes: int = CLASSES):
        self.capacity = capacity
        self.classes = min(classes, capacity)
        self.open: dict[int, list[Piece]] = {k: [] for k in range(1, self.classes + 1)}
        self.used = dict.fromkeys(self.open, 0)

    def add(self, doc: object, ids: bytes) -> Iterator[list[Piece]]:
        """Sequences that this document completes."""
        piece: Piece = (doc, 0, memoryview(ids), len(ids) // ID_BYTES)
        while _tokens(piece) >= self.capacity:
            full, piece = _cut(piece, self.capacity)
            yield [full]
        while length := _tokens(piece):
            k = min(self.capacity // length, self.classes)
            gap = self.capacity - self.used[k]
            complete = k < self.classes and len(self.open[k]) == k
            if not complete and length < gap:
                self.open[k].append(piece)
                self.used[k] += length
                return
            head, piece = _cut(piece, min(gap, length))
            yield [*self.open[k], head]
            self.open[k], self.used[k] = [], 0

    def rest(self) -> Iterator[list[Piece]]:
        """The pieces still waiting, end to end, in full sequences and then powers of two."""
        waiting = [piece for pieces in self.open.values() for piece in pieces]
        left = sum(map(_tokens, waiting))
        self.open, self.used = {k: [] for k in self.open}, dict.fromkeys(self.open, 0)
        waiting.reverse()
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            sequence = []
            while room:
                piece = waiting.pop()
                if _tokens(piece) > room:
                    piece, later = _cut(piece, room)
                    waiting.append(later)
                sequence.append(piece)
                room -= _tokens(piece)
            yield sequence


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    classes: int = CLASSES,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack the token ids of all ``docs`` (``doc_id``, ``text``) into sequences.

    Each document is its ids followed by ``end_id``. One row comes back for
    each piece: ``doc_id``; ``start``, its first token in the document;
    ``length``; ``ids``, little-endian unsigned 32-bit integers; ``doc_tokens``,
    the document's tokens in all; ``sequence_id``; and ``offset``, its first
    token in the sequence. Pieces of a sequence follow each other without a gap.

    A missing or empty text is the end id alone. Rows that repeat a document
    are packed again, a missing ``doc_id`` stays missing, no rows give no
    pieces, and other columns are ignored. A document of any length is cut
    into as many sequences as it fills. ``capacity`` should be a power of two:
    only then do the last sequences of a task need no padding.
    """
    content = docs.sparkSession.sparkContext.broadcast(vocabulary.read_file(tokenizer_path))
    end = end_id.to_bytes(ID_BYTES, "little")
    schema = (
        f"doc_id {id_type(docs)}, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long"
    )

    def rows(sequences: Iterator[list[Piece]], first: int) -> Iterator[tuple]:
        for number, sequence in enumerate(sequences, first):
            offset = 0
            for piece in sequence:
                doc, start, ids, total = piece
                yield doc, start, _tokens(piece), ids.tobytes(), total, number, offset
                offset += _tokens(piece)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary.word_vocabulary(content.value)
        packer = HarmonicPacker(capacity, classes)
        number = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        out = None
        for batch in slices(batches):
            out = out or pa.schema([("doc_id", batch.schema.field("doc_id").type), *OUTPUT])
            names = batch.column("doc_id").to_pylist()
            texts = words.encode(batch.column("text").to_pylist())
            made = [s for name, ids in zip(names, texts, strict=True) for s in packer.add(name, ids + end)]
            yield _batch(rows(iter(made), number), out)
            number += len(made)
        if out:
            yield _batch(rows(packer.rest(), number), out)

    return id_and_text(docs).mapInArrow(packed, schema)


OUTPUT = [
    ("start", pa.int64()),
    ("length", pa.int64()),
    ("ids", pa.binary()),
    ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()),
    ("offset", pa.int64()),
]


def _batch(rows: Iterator[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
