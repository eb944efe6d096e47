"""Reader of the raw event CSV files, as text lines for the typed load.

The shop delivers one CSV file per month: a header line, comma-separated
values, an empty field for a missing value. Several files are read as one
table, every value kept as text, so the same typed load (strict or with a
quarantine) applies as to the staged text table. Files are split by byte
range across tasks like any large CSV input, which is why a line carries
its file name but no line number (``line_no`` is NULL).

The header is checked against the nine expected column names, so a file
with columns in another order fails instead of being read shifted. Quotes
inside a quoted value are doubled, as in RFC 4180 files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.schema import EVENT_COLUMNS

CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EVENT_COLUMNS])


def read_event_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Event CSV files as rows of (source_file, line_no, nine text columns)."""
    lines = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("multiLine", False)
        .schema(CSV_SCHEMA)
        .csv(list(paths))
    )
    return lines.select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("source_file"),
        F.lit(None).cast(T.LongType()).alias("line_no"),
        *EVENT_COLUMNS,
    )
