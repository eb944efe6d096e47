"""Which events differ between two deliveries of the event data.

A delivery is stored by day, with a digest of each of many small blocks of every day beside it.
Comparing two deliveries reads the digests first: days without a differing block are not read at all,
and of the others only rows of differing blocks are moved. Equal deliveries thus cost a look at
their digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.schema import EVENT_COLUMNS, EVENT_KEY, EVENT_SCHEMA
from stagewise.session import checkpointed

#: Blocks of a day. More blocks find single changes with fewer rows, and make longer digests.
BLOCKS = 4096
#: What may change in an event, in alphabetical order.
VALUES = sorted(set(EVENT_COLUMNS) - set(EVENT_KEY))
#: Day under which events without a time are stored.
NO_DAY = "1970-01-01"

_EVENTS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA) + ", block int, day date"


def _digest(seed: int) -> Column:
    """Hash of all columns over a block. Nulls leave a hash as it is, so their places are hashed too."""
    nulls = [F.col(c).isNull() for c in EVENT_COLUMNS]
    return F.bit_xor(F.xxhash64(F.lit(seed), *EVENT_COLUMNS, *nulls))


def write_delivery(events: DataFrame, path: str) -> None:
    """Store ``events``, which must hold each event once, and their digests in the new folder ``path``.

    Events in order of time, as the clean events are, give few files.
    """
    day = F.coalesce(F.to_date("event_time"), F.lit(NO_DAY).cast("date"))
    placed = events.select(
        *EVENT_COLUMNS, F.pmod(F.xxhash64(*EVENT_KEY), F.lit(BLOCKS)).cast("int").alias("block"), day.alias("day")
    )
    rows = os.path.join(path, "events")
    placed.write.partitionBy("day").parquet(rows)
    digests = events.sparkSession.read.schema(_EVENTS).parquet(rows).groupBy("day", "block").agg(
        F.count("*").alias("events"), _digest(1).alias("digest"), _digest(2).alias("second_digest")
    )
    digests.write.parquet(os.path.join(path, "digests"))


def differing_blocks(spark: SparkSession, old: str, new: str) -> DataFrame:
    """``day`` and ``block`` of the blocks that are not the same in the deliveries at two paths."""
    a, b = (spark.read.parquet(os.path.join(path, "digests")) for path in (old, new))
    return a.subtract(b).unionByName(b.subtract(a)).select("day", "block").distinct()


def delivery_difference(spark: SparkSession, old: str, new: str) -> DataFrame:
    """One row per event that only one of the stored deliveries has, or that has other values in each.

    ``change`` is 'added', 'lost' or 'changed'; ``changed_columns`` names what changed. An event is
    known by its time, type, product, user and session. Nulls equal each other and nothing else.
    """
    blocks = checkpointed(differing_blocks(spark, old, new))
    # One value per calendar day at most, so that Spark leaves out the folders of all other days.
    days = [r.day for r in blocks.select("day").distinct().collect()]

    def rows(path: str, name: str) -> DataFrame:
        events = spark.read.schema(_EVENTS).parquet(os.path.join(path, "events")).filter(F.col("day").isin(days))
        return events.join(blocks, ["day", "block"], "left_semi").withColumn("delivery", F.lit(name))

    def side(name: str) -> Column:
        return F.max(F.when(F.col("delivery") == name, F.struct(*VALUES))).alias(name)

    # In ranges of time the rows move as they are, and are sorted only there.
    moved = rows(old, "old").unionByName(rows(new, "new")).repartitionByRange("event_time", "user_session", "product_id")
    both = moved.groupBy(*EVENT_KEY).agg(side("old"), side("new"))
    changed = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in VALUES]
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "lost")
        .when(F.col("old").eqNullSafe(F.col("new")), None)
        .otherwise("changed")
    )
    names = F.when(F.col("change") == "changed", F.concat_ws(",", *changed))
    return (
        both.withColumn("change", change)
        .filter("change is not null")
        .select("change", *EVENT_KEY, names.alias("changed_columns"))
    )
