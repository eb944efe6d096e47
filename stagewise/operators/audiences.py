"""Audiences over rolling weeks and months, from one small summary per day.

Distinct users cannot be added up over days, so a plain report of monthly audiences
reads a month of events for each of its rows. Here every day is reduced once to theta
sketches of its users. Sketches can be united over any range of days and intersected
with each other, so ranges are answered without the events, and a new day of
events costs one new summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.operators.activity import is_type
from stagewise.operators.clean import CLEAN_EVENTS_SQL
from stagewise.schema import PURCHASE, VIEW

#: Sketches keep up to two to this power users, and count exactly as long as there are no more.
#: Beyond, counts are off by 0.2% as a rule, and those of an intersection that holds a twentieth
#: of all users by 0.9%.
LOG_SIZE = 18
WEEK, MONTH = 7, 28


def daily_audiences(cp: DataFrame) -> DataFrame:
    """Sketches of each day's users: ``event_date``, ``viewers`` and ``buyers``.

    Only events with a time and a user count. A day on which nobody viewed or bought
    has empty sketches.
    """

    def users(event_type: str) -> Column:
        return F.theta_sketch_agg(F.when(is_type(event_type), F.col("user_id")), LOG_SIZE)

    timed = cp.filter(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
    return timed.groupBy("event_date").agg(users(VIEW).alias("viewers"), users(PURCHASE).alias("buyers"))


def write_daily_audiences(cp: DataFrame, path: str) -> None:
    """Write the summaries of the days in ``cp`` to the table at ``path``; all other days there stay.

    ``cp`` must hold its days whole, since a day's summary is replaced.
    """
    (
        daily_audiences(cp)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )


def read_daily_audiences(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("viewers binary, buyers binary, event_date date").parquet(path)


def audience_reach(daily: DataFrame) -> DataFrame:
    """Users of the week and the month that end with each day, from daily summaries.

    One row per day of ``daily``: its date; ``viewers_7d`` and ``viewers_28d``; ``buyers_28d``; and
    ``viewers_who_bought_28d``, the users who did both within the month, in any order.
    """
    # A day's sketches go into the ranges of the month that follows, united before they are moved.
    age = F.datediff("day", "event_date")
    days = F.sequence("event_date", F.date_add("event_date", MONTH - 1))
    ranges = daily.select("event_date", "viewers", "buyers", F.explode(days).alias("day")).groupBy("day").agg(
        F.min(age).alias("latest"),
        F.theta_union_agg(F.when(age < WEEK, F.col("viewers")), LOG_SIZE).alias("week"),
        F.theta_union_agg("viewers", LOG_SIZE).alias("viewers"),
        F.theta_union_agg("buyers", LOG_SIZE).alias("buyers"),
    )

    def size(sketch: str | Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    return ranges.filter("latest = 0").select(
        F.col("day").alias("event_date"),
        size("week").alias("viewers_7d"),
        size("viewers").alias("viewers_28d"),
        size("buyers").alias("buyers_28d"),
        size(F.theta_intersection("viewers", "buyers")).alias("viewers_who_bought_28d"),
    )


# SQL of the exact audiences, counted from the events of each range.
AUDIENCE_REACH_SQL = CLEAN_EVENTS_SQL + f""",
days AS (SELECT DISTINCT event_date AS day FROM cp WHERE event_time IS NOT NULL AND user_id IS NOT NULL),
users AS (
    SELECT day, user_id, bool_or(event_type = '{VIEW}' AND event_date > day - {WEEK}) AS viewed_in_week,
           bool_or(event_type = '{VIEW}') AS viewed, bool_or(event_type = '{PURCHASE}') AS bought
    FROM days JOIN cp ON event_date BETWEEN day - {MONTH - 1} AND day
    WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY day, user_id
)
SELECT day AS event_date, count(*) FILTER (WHERE viewed_in_week)::DOUBLE AS viewers_7d,
       count(*) FILTER (WHERE viewed)::DOUBLE AS viewers_28d, count(*) FILTER (WHERE bought)::DOUBLE AS buyers_28d,
       count(*) FILTER (WHERE viewed AND bought)::DOUBLE AS viewers_who_bought_28d
FROM users GROUP BY day
"""
