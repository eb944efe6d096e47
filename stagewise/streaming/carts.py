"""Alerts for carts that shoppers leave for a day without buying, raised while events stream in.

Whether a cart is abandoned is settled once no event can arrive any more that bears on it:
events may come up to ``LATEST_HOURS`` late, and those that come later are left out. So an alert is
final. Between batches only the cart and purchase rows of the last five days are kept, and a
shopper is forgotten once all of theirs are older.

The kept rows lie in two folders that batches take in turns, and the alerts of a batch in a folder of
its own. A batch that is repeated after a stop finds what the one before it left, and writes
the same again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise.operators.activity import is_type
from stagewise.schema import CART, EVENT_SCHEMA, PURCHASE
from stagewise.session import checkpointed, new_scratch_dir
from stagewise.sources import tables
from stagewise.streaming.jobs import file_stream, greatest_time_before

#: How late an event may arrive, by the latest event before it.
LATEST_HOURS = 72
#: How long a cart must be left.
LEFT_HOURS = 24

_KEPT = "user_id long, event_time timestamp, event_type string, product_id long"
_ALERTS = "user_id long, last_cart_time timestamp, products long"


def _hours(n: int) -> Column:
    return F.expr(f"interval {n} hours")


def _day(time: Column | str) -> Column:
    """Number of the stretch of ``LEFT_HOURS`` that holds a time."""
    return F.floor(F.unix_seconds(time) / (3600 * LEFT_HOURS))


def abandoned_carts(rows: DataFrame) -> DataFrame:
    """Carts left without a purchase or another cart row: ``user_id``, ``last_cart_time``, ``products``.

    ``rows`` are cart and purchase rows with a user and a time. ``products`` counts what the user
    carted in the day before, since the latest purchase. Nothing reaches further than a day, so
    each day of a user is looked at by itself, with the days beside it: a user with a large share of
    all rows is spread over many tasks.
    """
    moments = rows.groupBy("user_id", "event_time").agg(
        F.max(is_type(CART)).alias("carted"), F.max(is_type(PURCHASE)).alias("bought")
    )
    around = F.explode(F.array(*[_day("event_time") + n for n in (-1, 0, 1)]))
    by_time = Window.partitionBy("user_id", "day").orderBy("event_time")
    latest_first = Window.partitionBy("user_id", "day").orderBy(F.desc("event_time"))
    before, after = (w.rowsBetween(Window.unboundedPreceding, -1) for w in (by_time, latest_first))
    acted = F.when(F.col("carted") | F.col("bought"), F.col("event_time"))
    left = (
        moments.withColumn("day", around)
        .withColumn("next", F.min(acted).over(after))
        .withColumn("last_purchase", F.max(F.when(F.col("bought"), F.col("event_time"))).over(before))
        .filter(F.col("carted") & ~F.col("bought") & (F.col("day") == _day("event_time")))
        .filter(F.col("next").isNull() | (F.col("next") > F.col("event_time") + _hours(LEFT_HOURS)))
        .select("user_id", F.col("event_time").alias("last_cart_time"), "last_purchase", "day")
    )
    carted = rows.filter(is_type(CART)).select("user_id", "event_time", "product_id", _day("event_time").alias("day"))
    in_cart = (
        (F.col("event_time") <= F.col("last_cart_time"))
        & (F.col("event_time") >= F.col("last_cart_time") - _hours(LEFT_HOURS))
        & (F.col("last_purchase").isNull() | (F.col("event_time") > F.col("last_purchase")))
    )
    return (
        left.withColumn("day", F.explode(F.array(F.col("day") - 1, F.col("day"))))
        .join(carted, ["user_id", "day"])
        .filter(in_cart)
        .groupBy("user_id", "last_cart_time")
        .agg(F.count_distinct("product_id").alias("products"))
    )


def abandoned_cart_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str):
    """Start raising alerts from a file stream of events, in file order; returns the query."""
    spark = stream.sparkSession
    arriving = stream.select(
        "user_id", "event_time", "event_type", "product_id",
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row_index"),
    )

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        batch = checkpointed(batch.filter("event_time is not null"))
        held = lambda number, name: os.path.join(out_dir, "held", str(number % 2), name)
        if batch_id:
            kept = spark.read.schema(_KEPT).parquet(held(batch_id - 1, "rows"))
            (before,) = spark.read.schema("latest timestamp").parquet(held(batch_id - 1, "latest")).first()
        else:
            kept, before = spark.createDataFrame([], _KEPT), None
        seen = F.lit(before).cast("timestamp")
        latest = batch.agg(F.greatest(F.max("event_time"), seen).alias("latest"))
        (now,) = latest.first()
        # ``greatest`` skips nulls: the first row of all has nothing before it and is in time.
        behind = F.greatest("seen_max", seen) - _hours(LATEST_HOURS)
        in_time = greatest_time_before(batch).filter(behind.isNull() | (F.col("event_time") >= behind))
        known = F.col("user_id").isNotNull() & F.col("event_type").isin(CART, PURCHASE)
        rows = checkpointed(kept.unionByName(in_time.filter(known).select(*kept.columns)).distinct())

        settled = lambda latest: F.col("last_cart_time") < F.lit(latest).cast("timestamp") - _hours(LATEST_HOURS + LEFT_HOURS)
        alerts = abandoned_carts(rows).filter(settled(now) & ~F.coalesce(settled(before), F.lit(False)))
        alerts.write.mode("overwrite").parquet(os.path.join(out_dir, "alerts", f"batch={batch_id}"))
        needed = F.lit(now).cast("timestamp") - _hours(LATEST_HOURS + 2 * LEFT_HOURS)
        rows.filter(F.col("event_time") >= needed).write.mode("overwrite").parquet(held(batch_id, "rows"))
        latest.write.mode("overwrite").parquet(held(batch_id, "latest"))

    return (
        arriving.writeStream.foreachBatch(raise_alerts)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    path = os.path.join(out_dir, "alerts")
    return spark.read.schema(_ALERTS).option("basePath", path).parquet(os.path.join(path, "*")).select(
        "user_id", "last_cart_time", "products"
    )


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts raised over a stream of event_log."""
    run = new_scratch_dir(spark, "abandoned-carts")
    stream = file_stream(spark, tables.stream_glob(data_dir, "event_log"), EVENT_SCHEMA)
    abandoned_cart_stream(stream, run, os.path.join(run, "_checkpoint")).awaitTermination()
    return read_alerts(spark, run)


# SQL of the same alerts over all events at once, in the order of the file.
STREAM_ABANDONED_CARTS_SQL = f"""
WITH arrived AS (SELECT *, row_number() OVER () AS place FROM event_log),
timed AS (
    SELECT *, max(event_time) OVER (ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM arrived WHERE event_time IS NOT NULL
),
acts AS (
    SELECT DISTINCT user_id, event_time AS t, event_type, product_id FROM timed
    WHERE user_id IS NOT NULL AND event_type IN ('{CART}', '{PURCHASE}')
      AND (seen IS NULL OR event_time >= seen - INTERVAL {LATEST_HOURS} HOUR)
),
abandoned AS (
    SELECT DISTINCT user_id, t FROM acts c
    WHERE event_type = '{CART}'
      AND t < (SELECT max(event_time) FROM event_log) - INTERVAL {LATEST_HOURS + LEFT_HOURS} HOUR
      AND NOT EXISTS (SELECT 1 FROM acts a WHERE a.user_id = c.user_id AND a.t <= c.t + INTERVAL {LEFT_HOURS} HOUR
                      AND (a.t > c.t OR (a.t = c.t AND a.event_type = '{PURCHASE}')))
)
SELECT user_id, c.t AS last_cart_time, count(DISTINCT a.product_id) AS products
FROM abandoned c JOIN acts a USING (user_id)
WHERE a.event_type = '{CART}' AND a.t BETWEEN c.t - INTERVAL {LEFT_HOURS} HOUR AND c.t
  AND NOT EXISTS (SELECT 1 FROM acts p WHERE p.user_id = c.user_id AND p.event_type = '{PURCHASE}'
                  AND p.t >= a.t AND p.t < c.t)
GROUP BY user_id, c.t
"""
