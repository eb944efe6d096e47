"""Alerts for abandoned carts equal SQL over all events at once, however the stream is cut and stopped."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from oracle import duck, same_rows

from stagewise.schema import EVENT_SCHEMA
from stagewise.streaming import carts
from stagewise.streaming.jobs import file_stream


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_equal_sql(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    expected = duck(data).execute(carts.STREAM_ABANDONED_CARTS_SQL).fetchall()
    same, why = same_rows(carts.stream_abandoned_carts(spark, data).collect(), expected)
    assert expected and same, why


def test_batches_and_stops_change_nothing(spark, sf001, scratch):
    """The file arrives in four parts; the stream stops after each, and one batch is lost halfway and repeated."""
    table = pq.read_table(os.path.join(sf001, "event_log.parquet"))
    arrivals, out, checkpoint = (os.path.join(scratch, name) for name in ("arrivals", "out", "checkpoint"))
    os.mkdir(arrivals)
    size = table.num_rows // 4 + 1
    for part in range(4):
        pq.write_table(table.slice(part * size, size), os.path.join(arrivals, f"part-{part}.parquet"))
        carts.abandoned_cart_stream(file_stream(spark, arrivals, EVENT_SCHEMA), out, checkpoint).awaitTermination()
        if part == 2:
            # Without its note of success, the last batch counts as unfinished.
            for note in ("2", ".2.crc"):
                os.remove(os.path.join(checkpoint, "commits", note))
    expected = duck(sf001).execute(carts.STREAM_ABANDONED_CARTS_SQL).fetchall()
    same, why = same_rows(carts.read_alerts(spark, out).collect(), expected)
    assert same, why
    kept = spark.read.parquet(f"{out}/held/1/rows").selectExpr("max(event_time) - min(event_time)").first()[0]
    assert kept.days <= 5
