"""Streams over split input files, with a stop and restart between parts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from oracle import same_rows

from stagewise.operators import clean
from stagewise.schema import EVENT_SCHEMA
from stagewise.sources import tables
from stagewise.streaming import jobs as sj
from stagewise.streaming import merge


def _split(src: str, out_dir: str, parts: int) -> list[str]:
    """Cut one Parquet table into ``parts`` files in row order (made for the test)."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stage(paths: list[str], landing: str, upto: int) -> None:
    for path in paths[:upto]:
        target = os.path.join(landing, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


@pytest.fixture()
def event_parts(odd, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    return _split(tables.table_path(odd, "event_log"), src, 6)


def test_clean_stream_with_restart_equals_batch_clean(spark, odd, scratch, event_parts):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    table = os.path.join(scratch, "clean")
    weekly = os.path.join(scratch, "weekly")
    ckpt = os.path.join(scratch, "ckpt")
    _stage(event_parts, landing, 3)
    stream = sj.file_stream(spark, landing, EVENT_SCHEMA, max_files=1)
    sj.clean_stream(stream, table, ckpt, weekly).awaitTermination()
    _stage(event_parts, landing, 6)
    stream = sj.file_stream(spark, landing, EVENT_SCHEMA, max_files=2)
    sj.clean_stream(stream, table, ckpt, weekly).awaitTermination()
    want = clean.clean_events(tables.event_log(spark, odd))
    ok, msg = same_rows(merge.read_merged(spark, table).collect(), want.collect())
    assert ok, msg
    want_weekly = sj.weekly_funnel(clean.clean_priced(want))
    got_weekly = spark.read.parquet(weekly).select(*want_weekly.columns)
    ok, msg = same_rows(got_weekly.collect(), want_weekly.collect())
    assert ok, msg


def test_merge_is_idempotent(spark, odd, scratch):
    table = os.path.join(scratch, "clean")
    raw = tables.event_log(spark, odd)
    merge.merge_into_clean(raw, table)
    before = merge.read_merged(spark, table).collect()
    merge.merge_into_clean(raw.limit(500), table)
    after = merge.read_merged(spark, table).collect()
    ok, msg = same_rows(after, before)
    assert ok, msg


def test_unique_events_equal_batch_clean_over_a_restart(spark, sf001, scratch):
    for name in ("src", "landing"):
        os.makedirs(os.path.join(scratch, name))
    parts = _split(tables.table_path(sf001, "event_log"), os.path.join(scratch, "src"), 8)
    landing, out, ckpt = (os.path.join(scratch, name) for name in ("landing", "unique", "ckpt"))
    for upto in (3, 8):
        _stage(parts, landing, upto)
        stream = sj.file_stream(spark, landing, EVENT_SCHEMA, max_files=1)
        query = sj.unique_event_stream(stream, out, ckpt)
        query.awaitTermination()
        held = query.lastProgress["stateOperators"][0]["numRowsTotal"]
    batch = clean.clean_events(tables.event_log(spark, sf001)).filter("event_time is not null")
    final = "event_time <= (select max(event_time) - interval 72 hours from batch)"
    batch.createOrReplaceTempView("batch")
    want = spark.sql(f"select * from batch where {final}")
    ok, msg = same_rows(spark.read.parquet(out).select(*want.columns).collect(), want.collect())
    assert ok, msg
    # Only events that may still be repeated are held.
    assert held == batch.count() - want.count() < batch.count() / 4


def test_events_final_within_their_batch_are_never_held(spark, sf001, scratch):
    landing, out, ckpt = (os.path.join(scratch, name) for name in ("landing", "unique", "ckpt"))
    os.makedirs(landing)
    _stage(_split(tables.table_path(sf001, "event_log"), scratch, 1), landing, 1)
    query = sj.unique_event_stream(sj.file_stream(spark, landing, EVENT_SCHEMA), out, ckpt)
    query.awaitTermination()
    most = max(progress["stateOperators"][0]["numRowsTotal"] for progress in query.recentProgress)
    appended = spark.read.parquet(out).count()
    assert 0 < most < appended / 4


def test_late_repeats_change_held_events_and_no_others(spark, scratch):
    """Made-up events of one session: hours after the start, and prices in order of arrival."""
    landing, out, ckpt = (os.path.join(scratch, name) for name in ("landing", "unique", "ckpt"))
    batches = [
        [(0, 5), (0, 4), (100, 9)],  # 0 is final at once, 100 is held
        [(0, 1), (100, 7), (90, 3), (300, 8)],  # too late, a better repeat, a late event
        [(300, 6), (100, 2)],
        [(400, 1)],
    ]
    start = dt.datetime(2019, 10, 1, tzinfo=dt.timezone.utc)
    for rows in batches:
        events = [(start + dt.timedelta(hours=h), "view", 1, 1, "c", "b", Decimal(price), 1, "s") for h, price in rows]
        spark.createDataFrame(events, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        sj.unique_event_stream(sj.file_stream(spark, landing, EVENT_SCHEMA), out, ckpt).awaitTermination()
    found = spark.read.parquet(out).select("event_time", "price").collect()
    hours = {(r.event_time.astimezone(dt.timezone.utc) - start) // dt.timedelta(hours=1): int(r.price) for r in found}
    assert len(found) == len(hours) and hours == {0: 4, 90: 3, 100: 7, 300: 6}
