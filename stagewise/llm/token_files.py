"""Token ids of a corpus in compressed files, in the order of the documents.

A token folder holds two Parquet tables, so Spark's commit protocol covers the
writing and any store that Spark reads can hold it:

``frequencies``
    ``token``, ``n``: how often each id occurs. All blocks share this table.
``blocks``
    One row per block, in folders ``part=<k>`` whose documents ascend with k.
    ``block`` counts within a part and ``first`` is the number of ids before it
    there; ``doc_ids`` and ``lengths`` are its whole documents in ascending
    order; ``data`` is their ids, coded by ``rans``, with the checksum and the
    lane states that decoding starts from.

Every block is a checkpoint: it decodes with nothing but the frequencies, so
a reader starts anywhere and reads all blocks at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise.llm import rans, vocabulary
from stagewise.llm.arrow_rows import id_and_text, id_type, slices
from stagewise.session import stored

END_ID = 2
#: Tokens after which a block is closed; it is longer only by its last document.
BLOCK_TOKENS = 1 << 20
DOCS_PER_PART = 4_096
MOST_PARTS = 10_000
BLOCK_SCHEMA = (
    "part long, block long, first long, n_tokens long, "
    "doc_ids array<long>, lengths array<long>, data binary"
)


def _encoder(docs: DataFrame, tokenizer_path: str, end_id: int):
    """A function for tasks: ids of texts, each with the end id, as the bytes of 32-bit integers."""
    content = docs.sparkSession.sparkContext.broadcast(vocabulary.read_file(tokenizer_path))
    end = end_id.to_bytes(4, "little")
    return lambda texts: [
        ids + end for ids in vocabulary.word_vocabulary(content.value).encode(texts)
    ]


def _added(total: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """``total``, the occurrences of each id, with those in ``ids``."""
    found = np.bincount(ids, minlength=len(total))
    found[: len(total)] += total
    return found


def count_tokens(counts: DataFrame) -> DataFrame:
    """How often each id occurs, ``token`` and ``n``, from what each task has counted (``counts``)."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            total = np.frombuffer(batch.column("counts")[0].as_py(), np.int64)
            tokens = np.flatnonzero(total)
            yield pa.record_batch({"token": tokens, "n": total[tokens]})

    return counts.mapInArrow(listed, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _part_bounds(docs: DataFrame) -> list:
    """Ids at which the parts begin, so that each has about DOCS_PER_PART documents."""
    count = docs.count()
    parts = min(MOST_PARTS, -(-count // DOCS_PER_PART))
    if parts < 2:
        return []
    shares = [k / parts for k in range(1, parts)]
    found = docs.select(F.percentile_approx("doc_id", shares, 10 * MOST_PARTS)).first()[0]
    return sorted(set(found or []))


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID
) -> None:
    """Write the ids of all ``docs`` (integer ``doc_id``, ``text``) to the new folder ``path``.

    Each document is the ids of its whole text followed by ``end_id``; a
    missing or empty text is the end id alone. Documents ascend by ``doc_id``,
    a missing one first; rows that repeat an id are written next to each
    other. No rows give a folder without blocks. Other columns are ignored.
    """
    spark = docs.sparkSession
    encode = _encoder(docs, tokenizer_path, end_id)
    bounds = np.array(_part_bounds(docs), np.int64)
    kind = id_type(docs)

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row of a task has no document but the number of times that each id occurred.
        total, names = np.zeros(0, np.int64), None
        for batch in slices(batches):
            names = batch.column("doc_id")
            part = np.searchsorted(bounds, names.fill_null(np.iinfo(np.int64).min).to_numpy(), "right")
            # Two bytes hold most vocabularies' ids and halve what is shuffled.
            wide = encode(batch.column("text").to_pylist())
            total = _added(total, np.frombuffer(b"".join(wide), "<u4"))
            ids, none = [_narrow(x) for x in wide], pa.nulls(len(wide), pa.binary())
            yield pa.record_batch({"part": pa.array(part, pa.int64()), "doc_id": names, "ids": ids, "counts": none})
        if names is not None:
            none = [pa.nulls(1, kind) for kind in (pa.int64(), names.type, pa.binary())]
            yield pa.record_batch([*none, pa.array([total.tobytes()])], ["part", "doc_id", "ids", "counts"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, first, names, waiting, size = None, 0, 0, [], [], 0

        def block() -> pa.RecordBatch:
            tokens = np.concatenate(waiting)
            return pa.record_batch(
                {
                    "part": [part],
                    "block": [number],
                    "first": [first],
                    "n_tokens": [len(tokens)],
                    "doc_ids": pa.array([names], pa.list_(pa.int64())),
                    "lengths": pa.array([[len(x) for x in waiting]], pa.list_(pa.int64())),
                    "data": [rans.encode(tokens, table())],
                }
            )

        for batch in slices(batches):
            for its_part, name, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if waiting and (its_part != part or size >= BLOCK_TOKENS):
                    yield block()
                    number, first, names, waiting, size = number + 1, first + size, [], [], 0
                if its_part != part:
                    part, number, first = its_part, 0, 0
                names.append(name)
                waiting.append(_wide(ids))
                size += len(waiting[-1])
        if waiting:
            yield block()

    # Stored, so that counting and coding share one pass of the tokenizer.
    encoded = stored(
        id_and_text(docs).mapInArrow(tokenised, f"part long, doc_id {kind}, ids binary, counts binary"), "token-ids"
    )
    count_tokens(encoded.where("counts is not null").select("counts")).write.parquet(os.path.join(path, "frequencies"))
    table = _table_reader(spark, path)
    (
        encoded.where("part is not null")
        .select("part", "doc_id", "ids")
        .repartition("part")
        .sortWithinPartitions("part", "doc_id")
        .mapInArrow(blocks, BLOCK_SCHEMA)
        .write.partitionBy("part")
        .parquet(os.path.join(path, "blocks"))
    )


def _narrow(ids: bytes) -> bytes:
    wide = np.frombuffer(ids, "<u4")
    return b"\2" + wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else b"\4" + ids


def _wide(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, "<u2" if ids[0] == 2 else "<u4", offset=1)


@lru_cache(maxsize=4)
def _table(symbols: bytes, counts: bytes) -> rans.FrequencyTable:
    return rans.FrequencyTable(np.frombuffer(symbols, np.int64), np.frombuffer(counts, np.int64))


def _table_reader(spark: SparkSession, path: str):
    """A function for tasks that gives the folder's frequency table.

    The table has one row for each id of the vocabulary at most.
    """
    rows = spark.read.parquet(os.path.join(path, "frequencies")).orderBy("token").toArrow()
    shared = spark.sparkContext.broadcast(
        tuple(rows.column(name).to_numpy().tobytes() for name in ("token", "n"))
    )
    return lambda: _table(*shared.value)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: ``doc_id``; ``start``, the ids of all documents before
    it; ``n_tokens``; and ``ids``, little-endian unsigned 32-bit integers.

    Blocks are decoded independently. A damaged block raises ``rans.DamagedBlock``.
    """
    table = _table_reader(spark, path)
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(os.path.join(path, "blocks"))
    # One row for each of at most MOST_PARTS parts.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            data = rans.decode(row["data"], table()).tobytes()
            lengths = np.array(row["lengths"], np.int64)
            stops = np.cumsum(lengths)
            cuts = zip((4 * (stops - lengths)).tolist(), (4 * stops).tolist(), strict=True)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": row["first"] + stops - lengths,
                    "n_tokens": lengths,
                    "ids": [data[a:b] for a, b in cuts],
                }
            )

    first = (F.col("earlier") + F.col("first")).alias("first")
    located = stored.join(F.broadcast(parts), "part").select("doc_ids", "lengths", "data", first)
    return located.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
