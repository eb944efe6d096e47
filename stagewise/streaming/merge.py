"""Idempotent merge of new events into the clean table.

The clean table is stored as Parquet partitioned by ``event_date``. A
merge reads only the partitions the new rows fall into, unions them with
the new rows, reduces every event key to its survivor again (the same
minimum rule as ``clean.remove_repeats``) and replaces just those
partitions (dynamic partition overwrite). Because keeping a minimum is
idempotent and order-free, merging the same rows twice, merging in any
order, or re-running a merge after a failure all give the table that one
batch clean of all rows would give. The merged days are written aside and noted
before the table is touched, so a merge stopped half-way is completed by the
next one, and deleted once they stand in the table. Late rows simply land in
their older partition; nothing is dropped by a watermark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from stagewise.functions import calendar as cal
from stagewise.operators import clean
from stagewise.schema import CLEAN_COLUMNS, EVENT_COLUMNS
from stagewise.session import discard, stored

PARTITION = "event_date"


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def prepare(raw: DataFrame) -> DataFrame:
    """Fill and drop steps of the clean table, on new raw rows."""
    return clean.drop_untrackable(clean.fill_missing(raw.select(*EVENT_COLUMNS)))


def merge_into_clean(new_raw: DataFrame, table_path: str) -> None:
    """Merge typed raw events into the clean table at ``table_path``."""
    spark = new_raw.sparkSession
    publish_pending(spark, table_path)
    incoming = prepare(new_raw)
    if not table_exists(spark, table_path):
        # These rows, and those merged below, lie in order of time: each task writes to few days.
        merged = clean.derive_columns(clean.remove_repeats(incoming))
        merged.write.mode("overwrite").partitionBy(PARTITION).parquet(table_path)
        return
    day = cal.event_date(cal.utc_wall_clock(F.col("event_time"), spark))
    touched_days = [r[0] for r in incoming.select(day).distinct().collect()]
    current = spark.read.parquet(table_path)
    known_days = [d for d in touched_days if d is not None]
    in_touched = F.col(PARTITION).isin(*known_days) if known_days else F.lit(False)
    if None in touched_days:
        in_touched = in_touched | F.col(PARTITION).isNull()
    existing = current.filter(in_touched).select(*EVENT_COLUMNS)
    merged = clean.derive_columns(clean.remove_repeats(existing.unionByName(incoming)))
    location = stored(merged, "merged-days").inputFiles()
    if not location:
        return
    _note_pending(spark, table_path, os.path.dirname(location[0]))
    publish_pending(spark, table_path)


def _note_pending(spark: SparkSession, table_path: str, folder: str | None) -> None:
    note = spark.createDataFrame([(folder,)], "folder string")
    note.coalesce(1).write.mode("overwrite").parquet(_note_path(table_path))


def _note_path(table_path: str) -> str:
    return table_path.rstrip("/") + "_pending"


def publish_pending(spark: SparkSession, table_path: str) -> None:
    """Replace the table's days by those of a complete merge that is still noted as pending.

    Spark deletes a day's old files before it moves the new ones in. After a stop between
    the two the days still stand in the pending folder, and publishing them again
    restores them; doing so twice changes nothing.
    """
    if not table_exists(spark, _note_path(table_path)):
        return
    note = spark.read.parquet(_note_path(table_path)).first()
    if note is None or note["folder"] is None:
        return
    (
        spark.read.parquet(note["folder"])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(table_path)
    )
    _note_pending(spark, table_path, None)
    discard(spark, os.path.basename(note["folder"]))


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*CLEAN_COLUMNS)


def table_dir(root: str, name: str) -> str:
    return os.path.join(root, name)
