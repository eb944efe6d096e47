"""Streaming and incremental jobs.

* ``ingest_text_stream``: event text lines stream in; each micro-batch is
  typed, good lines and bad lines are written to per-batch folders named
  by the batch id. A replayed batch (after a stop or a failure) has the
  same id and the same lines, and overwrites its own folders, so every line
  lands exactly once. The source's committed offsets make a restart resume
  after the last finished batch.
* ``clean_stream``: raw events stream in and each micro-batch is merged
  into the clean table with ``merge.merge_into_clean``; late rows land in
  their own day and repeats never add rows.
* ``unique_event_stream``: clean events are appended once each, as soon as no
  repeat can arrive any more, for consumers that cannot take changed rows. Only
  events that are open at the end of a batch are held as state.
* ``weekly_funnel_stream``: after each merge, the weeks the batch touched
  are recomputed from the clean table and replaced in the weekly table.
* ``late_event_audit``: arrival-order lateness, see its docstring.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise.functions import calendar as cal
from stagewise.operators import clean
from stagewise.operators.activity import segment_funnel
from stagewise.functions.numeric import money
from stagewise.schema import CLEAN_COLUMNS, EVENT_SCHEMA, EVENT_TEXT_SCHEMA
from stagewise.session import checkpointed, new_scratch_dir
from stagewise.sources import tables, text_load
from stagewise.streaming import merge

#: How long after its time an event or a repeat of it may arrive.
LATEST_ARRIVAL = "72 hours"

#: Microseconds since 1970 that come before every event.
BEFORE_ALL_TIME = -(2**62)


def file_stream(spark: SparkSession, path_glob: str, schema, max_files: int | None = None):
    """A Parquet file stream over the files matching ``path_glob``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path_glob)


# --- ingest of text lines ----------------------------------------------------


def ingest_text_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str):
    """Start the typed ingest of a stream of text lines; returns the query."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = checkpointed(text_load.with_parse(batch))
        text_load.good_lines(parsed).write.mode("overwrite").parquet(
            os.path.join(out_dir, "events", f"batch={batch_id}")
        )
        text_load.bad_lines(parsed).write.mode("overwrite").parquet(
            os.path.join(out_dir, "quarantine", f"batch={batch_id}")
        )

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_ingested(spark: SparkSession, out_dir: str, part: str = "events") -> DataFrame:
    path = os.path.join(out_dir, part)
    cols = ["source_file", "line_no"] + [f.name for f in EVENT_SCHEMA.fields]
    if part == "quarantine":
        cols = [f.name for f in EVENT_TEXT_SCHEMA.fields]
    return spark.read.option("basePath", path).parquet(path).select(*cols)


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_scratch_dir(spark, "ingest")
    stream = file_stream(spark, tables.stream_glob(data_dir, "event_text"), EVENT_TEXT_SCHEMA)
    ingest_text_stream(stream, run, os.path.join(run, "_checkpoint")).awaitTermination()
    return read_ingested(spark, run)


# --- clean table from a stream -----------------------------------------------


def clean_stream(stream: DataFrame, table_path: str, checkpoint_dir: str, weekly_path=None):
    """Start merging a raw event stream into the clean table; returns the query."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge.merge_into_clean(batch, table_path)
        if weekly_path is not None:
            refresh_weeks(batch, table_path, weekly_path)

    return (
        stream.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def stream_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_scratch_dir(spark, "clean-stream")
    table = os.path.join(run, "clean_events")
    stream = file_stream(spark, tables.stream_glob(data_dir, "event_log"), EVENT_SCHEMA)
    clean_stream(stream, table, os.path.join(run, "_checkpoint")).awaitTermination()
    return merge.read_merged(spark, table)


# --- clean events appended once ----------------------------------------------


def unique_event_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str, latest: str = LATEST_ARRIVAL):
    """Append clean events to ``out_dir``, each once and for good; returns the query that holds the open ones.

    Consumers that cannot take changed rows, such as message queues and append-only
    tables, get an event when no repeat of it can arrive any more: ``latest`` after its time,
    measured by the latest event seen. Until then its best row so far is kept as state, so the
    state holds the events of that span and no others. The rows are those of the clean
    table; events without a time, and those that arrive later still, are left out.

    Events that a batch both opens and closes never become state, so a long backlog
    costs no more than cleaning it. Each folder of ``out_dir`` is named by its batch, and a replayed batch
    overwrites its own.
    """
    arrivals = os.path.join(checkpoint_dir, "arrivals")
    settled = stream.writeStream.foreachBatch(_settle_batch(out_dir, checkpoint_dir, latest))
    settled.option("checkpointLocation", arrivals).trigger(availableNow=True).start().awaitTermination()

    def append(batch: DataFrame, batch_id: int) -> None:
        _append_events(batch, os.path.join(out_dir, f"part=held-{batch_id}"))

    held = file_stream(stream.sparkSession, os.path.join(checkpoint_dir, "open", "*"), merge.prepare(stream).schema)
    return (
        clean.derive_columns(clean.lowest_of_repeats(held.withWatermark("event_time", latest)))
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", os.path.join(checkpoint_dir, "held"))
        .trigger(availableNow=True)
        .start()
    )


def _append_events(events: DataFrame, folder: str) -> None:
    events.write.mode("overwrite").partitionBy("event_date").parquet(folder)


def _settle_batch(out_dir: str, checkpoint_dir: str, latest: str):
    """Write the events of a batch that are new and final at its end, and lay the open ones aside.

    An event newer than all earlier batches has no repeat in them. One that is not may have, and
    goes to the open ones even if it is final by now. Times are counted in microseconds.
    """
    time = F.unix_micros("event_time")
    span = F.expr(f"unix_micros(timestamp_micros(0) + interval {latest})")

    def newest_path(batch_id: int) -> str:
        return os.path.join(checkpoint_dir, "newest", f"batch-{batch_id}")

    def settle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        timed = merge.prepare(batch).filter("event_time is not null")
        before = BEFORE_ALL_TIME
        if batch_id:
            before = spark.read.schema("newest long").parquet(newest_path(batch_id - 1)).first()["newest"]
        newest = timed.agg(F.greatest(F.lit(before), F.max(time)).alias("newest")).first()["newest"]
        final = (time > before) & (time <= F.lit(newest) - span)
        _append_events(
            clean.derive_columns(clean.remove_repeats(timed.filter(final))),
            os.path.join(out_dir, f"part=new-{batch_id}"),
        )
        in_time = time > F.lit(before) - span
        timed.filter(in_time & ~final).write.mode("overwrite").parquet(
            os.path.join(checkpoint_dir, "open", f"batch-{batch_id}")
        )
        note = spark.createDataFrame([(newest,)], "newest long")
        note.coalesce(1).write.mode("overwrite").parquet(newest_path(batch_id))

    return settle


def stream_unique_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean events that are final, appended from a stream of event_log."""
    run = new_scratch_dir(spark, "unique-events")
    out = os.path.join(run, "events")
    stream = file_stream(spark, tables.stream_glob(data_dir, "event_log"), EVENT_SCHEMA)
    unique_event_stream(stream, out, os.path.join(run, "_checkpoint")).awaitTermination()
    schema = clean.derive_columns(merge.prepare(stream)).schema
    return spark.read.schema(schema).parquet(out).select(*CLEAN_COLUMNS)


def merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table from event_log, then merge the good text lines into it."""
    run = new_scratch_dir(spark, "merge")
    table = os.path.join(run, "clean_events")
    merge.merge_into_clean(tables.event_log(spark, data_dir), table)
    batch = text_load.good_lines(text_load.with_parse(tables.event_text(spark, data_dir)), False)
    merge.merge_into_clean(batch, table)
    return merge.read_merged(spark, table)


# --- weekly funnel kept current ----------------------------------------------


def weekly_funnel(cp: DataFrame) -> DataFrame:
    """Per week: viewers, carters, purchasers, purchase rows, revenue (0 if none)."""
    timed = cp.filter(F.col("event_time").isNotNull())
    seg = segment_funnel(timed, "user_id", ["event_week"])
    return seg.select(
        "event_week",
        "viewers",
        "carters",
        "purchasers",
        F.col("total_purchases").alias("purchases"),
        money(F.coalesce(F.col("total_revenue"), F.lit(0))).alias("revenue"),
    )


def refresh_weeks(batch: DataFrame, table_path: str, weekly_path: str) -> None:
    """Recompute the weeks a batch touched and replace them in the weekly table."""
    spark = batch.sparkSession
    t = cal.utc_wall_clock(F.col("event_time"), spark)
    weeks = [
        r[0]
        for r in batch.filter(F.col("event_time").isNotNull())
        .select(cal.week_start(t))
        .distinct()
        .collect()
    ]
    if not weeks:
        return
    days = [w + dt.timedelta(days=i) for w in weeks for i in range(7)]
    table = spark.read.parquet(table_path)
    rows = table.filter(F.col(merge.PARTITION).isin(*days))
    touched = spark.createDataFrame([(w,) for w in weeks], "event_week date")
    # A touched week without clean-priced rows is written without counts, which hides it.
    fresh = checkpointed(
        touched.join(weekly_funnel(clean.clean_priced(rows)), "event_week", "left")
    )
    (
        fresh.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_week")
        .parquet(weekly_path)
    )


WEEKLY_SCHEMA = (
    "viewers long, carters long, purchasers long, purchases long, revenue decimal(18,2), event_week date"
)


def read_weeks(spark: SparkSession, weekly_path: str) -> DataFrame:
    """The weekly funnel that ``refresh_weeks`` keeps; empty before the first dated event."""
    if merge.table_exists(spark, weekly_path):
        weeks = spark.read.parquet(weekly_path).where("viewers is not null")
    else:
        weeks = spark.createDataFrame([], WEEKLY_SCHEMA)
    return weeks.select("event_week", "viewers", "carters", "purchasers", "purchases", "revenue")


def stream_weekly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_scratch_dir(spark, "weekly-stream")
    table = os.path.join(run, "clean_events")
    weekly = os.path.join(run, "weekly_funnel")
    stream = file_stream(spark, tables.stream_glob(data_dir, "event_log"), EVENT_SCHEMA)
    clean_stream(stream, table, os.path.join(run, "_checkpoint"), weekly).awaitTermination()
    return read_weeks(spark, weekly)


# --- lateness in arrival order -----------------------------------------------

BLOCK_ROWS = 1 << 20


def greatest_time_before(rows: DataFrame) -> DataFrame:
    """``rows`` with ``seen_max``, the greatest ``event_time`` of all that arrived before each.

    Arrival order is the file order: (``file``, ``row_index`` in the file).
    Rows are cut into blocks of consecutive rows; the greatest event time of
    every earlier block comes from a table with one row per block, and the
    greatest earlier time inside a block from a window over that block only,
    so no task holds more than one block.
    """
    rows = rows.withColumn("block", F.floor(F.col("row_index") / F.lit(BLOCK_ROWS)))
    blocks = rows.groupBy("file", "block").agg(F.max("event_time").alias("block_max"))
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select("file", "block", F.max("block_max").over(before).alias("prior_max"))
    inside = Window.partitionBy("file", "block").orderBy("row_index").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        rows.withColumn("inner_max", F.max("event_time").over(inside))
        .join(prefix, ["file", "block"])
        .withColumn("seen_max", F.greatest("prior_max", "inner_max"))
    )


def late_event_audit(events: DataFrame, tolerance_sec: int = 3600) -> DataFrame:
    """Per UTC day: rows, rows later than an earlier-arrived row by more than
    ``tolerance_sec``, and the largest such lateness."""
    spark = events.sparkSession
    rows = events.select(
        "event_time",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row_index"),
    ).filter(F.col("event_time").isNotNull())
    scored = greatest_time_before(rows).withColumn(
        "lateness", F.unix_timestamp("seen_max") - F.unix_timestamp("event_time")
    )
    late = F.col("lateness") > tolerance_sec
    day = cal.event_date(cal.utc_wall_clock(F.col("event_time"), spark))
    return (
        scored.groupBy(day.alias("event_date"))
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(late).alias("late_rows"),
            F.max(F.when(late, F.col("lateness"))).cast("bigint").alias("max_lateness_sec"),
        )
        .orderBy("event_date")
    )


def stream_late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_event_audit(spark.read.parquet(tables.table_path(data_dir, "event_log")))


# --- report files ------------------------------------------------------------


def export_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report suite over one materialised clean table and write CSVs."""
    from stagewise.plans import export

    return export.export_reports(spark, data_dir, new_scratch_dir(spark, "reports"))


# SQL of the clean events whose repeats have all had the time to arrive.
STREAM_UNIQUE_EVENTS_SQL = clean.CLEAN_EVENT_VIEW_SQL.rstrip() + f"""
WHERE event_time <= (SELECT max(event_time) FROM clean) - INTERVAL {LATEST_ARRIVAL}
"""
