"""Arrow batches in and out of Python tasks, a few rows at a time.

Spark hands a Python task batches of up to ten thousand rows. Texts are long,
so the operators work on small slices of each batch: what a task holds at
once is one slice and its results, whatever the size of its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_ROWS = 512


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in the same order, at most ``rows`` of them at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only the columns ``doc_id`` and ``text``; a missing text is an empty one."""
    return docs.select(docs["doc_id"], F.coalesce(docs["text"], F.lit("")).alias("text"))


def id_type(docs: DataFrame) -> str:
    """Type of ``doc_id`` as it is written in a schema string."""
    return docs.schema["doc_id"].dataType.simpleString()
