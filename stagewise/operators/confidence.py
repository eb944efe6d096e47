"""How certain the purchase rate and the revenue per user of a segment are.

The intervals come from a bootstrap: users are redrawn with replacement many times, each with all
their events, and the middle 95% of the redrawn figures is reported. A user's number of
appearances in a redraw is a Poisson draw, so users need no common urn. Moreover, Poisson draws
add up: users of a segment who spent the same are drawn together, by one draw with their number
as its mean. The work thus grows with the different sums spent, not with the users.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.operators.activity import is_type
from stagewise.schema import BRAND_FILL, PURCHASE

DIMENSIONS = ["day_name", "price_tier", "brand"]
#: With 1,000 redraws the ends of an interval have a standard error of 2% of its width.
REDRAWS = 1000
INTERVAL = [0.025, 0.975]

_TOTALS = "dimension string, segment string, users array<bigint>, buyers array<bigint>, cents array<bigint>"


def _redraw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of every redraw per run of rows of one segment; place 0 holds the totals as they are.

    A draw's seed is made from what it stands for, so neither the order of rows nor their
    partitions change a result.
    """

    def row(of: tuple[str, str], totals: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([of[0]]), pa.array([of[1]]), *(pa.array([t], pa.list_(pa.int64())) for t in totals)],
            ["dimension", "segment", "users", "buyers", "cents"],
        )

    held, totals = None, None
    for batch in batches:
        for dimension, segment, cents, users in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (dimension, segment) != held:
                if held:
                    yield row(held, totals)
                held, totals = (dimension, segment), np.zeros((3, REDRAWS + 1), np.int64)
            seed = hashlib.blake2b(repr((dimension, segment, cents)).encode(), digest_size=16).digest()
            drawn = np.random.default_rng(int.from_bytes(seed, "little")).poisson(users, REDRAWS)
            drawn = np.concatenate(([users], drawn))
            totals += np.stack((drawn, drawn * (cents > 0), drawn * cents))
    if held:
        yield row(held, totals)


def segment_confidence(cp: DataFrame) -> DataFrame:
    """Purchase rate and revenue per user with 95% intervals, per weekday, price tier and brand.

    ``cp`` holds events with a positive price and a user. A user counts in each segment with an
    event of theirs, and as a buyer where one is a purchase. Missing segments are left out.
    """
    segments = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in DIMENSIONS])
    spent = F.coalesce(F.sum(F.when(is_type(PURCHASE), F.col("price"))), F.lit(0))
    users = (
        cp.select("user_id", "event_type", "price", F.inline(segments))
        .filter(F.col("segment").isNotNull() & (F.col("segment") != BRAND_FILL))
        .groupBy("dimension", "segment", "user_id")
        .agg((spent * 100).cast("long").alias("cents"))
    )
    alike = users.groupBy("dimension", "segment", "cents").agg(F.count("*").alias("users"))
    # By range, a small segment lies in one task and a large one is spread over several.
    order = ["dimension", "segment", "cents"]
    redrawn = alike.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_redraw, _TOTALS)
    place = F.col("pos") == 0
    rate = F.try_divide(100 * F.col("buyers"), F.col("users"))
    revenue = F.try_divide(F.col("cents") / 100, F.col("users"))
    ends = F.array(*[F.lit(p) for p in INTERVAL])
    figures = (
        redrawn.select("dimension", "segment", F.posexplode(F.arrays_zip("users", "buyers", "cents")))
        .groupBy("dimension", "segment", "pos")
        .agg(*[F.sum(f"col.{name}").alias(name) for name in ("users", "buyers", "cents")])
        .groupBy("dimension", "segment")
        .agg(
            F.max(F.when(place, F.col("users"))).alias("users"),
            F.max(F.when(place, rate)).alias("rate"),
            F.percentile(F.when(~place, rate), ends).alias("rates"),
            F.max(F.when(place, revenue)).alias("revenue"),
            F.percentile(F.when(~place, revenue), ends).alias("revenues"),
        )
    )
    return figures.select(
        "dimension",
        "segment",
        "users",
        F.col("rate").alias("purchase_rate_pct"),
        F.col("rates")[0].alias("rate_low"),
        F.col("rates")[1].alias("rate_high"),
        F.col("revenue").alias("revenue_per_user"),
        F.col("revenues")[0].alias("revenue_low"),
        F.col("revenues")[1].alias("revenue_high"),
    )
