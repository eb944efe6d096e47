"""The routes that sessions most often take through departments and funnel steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.operators.clean import CLEAN_EVENTS_SQL
from stagewise.schema import CART, PURCHASE, VIEW
from stagewise.session import stored

#: A path is frequent if at least one session in this many takes it.
ONE_IN = 1000
#: Paths that the summary keeps counts of. Its counts are then off by at most 0.006% of all sessions.
TRACKED = 49_152
#: No more paths than this can reach the limit, that error included.
CANDIDATES = 1_200
#: Order of events of the same time; all other types follow.
TYPE_ORDER = [VIEW, CART, "remove_from_cart", PURCHASE]


def _without_repeats(steps: Column) -> Column:
    """``steps`` with equal neighbours taken once."""
    return F.filter(steps, lambda step, i: (i == 0) | (step != F.get(steps, i - 1)))


def session_pieces(clean: DataFrame) -> DataFrame:
    """Each session's steps, hour by hour: ``user_session``, ``hour``, ``steps``.

    A step is an event's type with the first part of its category. Hours keep a session that holds
    a large share of all events from being sorted in one task.
    """
    department = F.substring_index("category_code", ".", 1)
    place = F.array_position(F.array(*[F.lit(t) for t in TYPE_ORDER]), F.col("event_type"))
    event = F.struct(
        "event_time",
        F.when(place > 0, place).otherwise(len(TYPE_ORDER) + 1).alias("place"),
        F.concat("event_type", F.lit(":"), department).alias("step"),
    )
    pieces = (
        clean.filter(F.col("event_time").isNotNull())
        .groupBy("user_session", F.date_trunc("hour", "event_time").alias("hour"))
        .agg(F.array_sort(F.collect_set(event)).getField("step").alias("steps"))
    )
    return pieces.withColumn("steps", _without_repeats(F.col("steps")))


def frequent_session_paths(clean: DataFrame) -> DataFrame:
    """Paths taken by at least 0.1% of all sessions, with their exact numbers of sessions.

    A summary of fixed size finds the few paths that may be frequent, so paths are never all
    counted; only sessions on one of those few are then counted. A path with over 1,000 times the steps of a
    mean session cannot be frequent, as there are not enough steps; such sessions count in the total only.
    """
    pieces = stored(session_pieces(clean), "session-pieces")
    totals = pieces.agg(F.count_distinct("user_session").alias("all_sessions"), F.sum(F.size("steps")).alias("steps"))
    longest = totals.select("all_sessions", (ONE_IN * F.col("steps") / F.col("all_sessions")).alias("longest"))
    fits = F.size("steps") <= F.col("longest")
    in_order = F.array_sort(F.collect_list(F.when(fits, F.struct("hour", "steps")))).getField("steps")
    taken = (
        pieces.crossJoin(F.broadcast(longest))
        .groupBy("user_session")
        .agg(F.flatten(in_order).alias("steps"), F.bool_and(fits).alias("fits"), F.max("all_sessions").alias("all_sessions"))
        .filter("fits")
        .select("all_sessions", F.array_join(_without_repeats(F.col("steps")), " > ").alias("path"))
        .withColumn("path_hash", F.xxhash64("path"))
    )
    summary = taken.agg(F.expr(f"approx_top_k(path_hash, {CANDIDATES}, {TRACKED})").alias("top"))
    candidates = summary.select(F.explode("top.item").alias("path_hash"))
    return (
        taken.join(F.broadcast(candidates), "path_hash", "left_semi")
        .groupBy("path")
        .agg(F.count("*").alias("sessions"), F.max("all_sessions").alias("all_sessions"))
        .filter(F.col("sessions") * ONE_IN >= F.col("all_sessions"))
        .select("path", "sessions", (100 * F.col("sessions") / F.col("all_sessions")).alias("pct_of_sessions"))
    )


# SQL that counts every path.
FREQUENT_SESSION_PATHS_SQL = CLEAN_EVENTS_SQL + f""",
steps AS (
    SELECT user_session, event_time, event_type || ':' || split_part(category_code, '.', 1) AS step,
           coalesce(list_position({TYPE_ORDER}, event_type), {len(TYPE_ORDER) + 1}) AS place
    FROM clean WHERE event_time IS NOT NULL
),
marked AS (
    SELECT *, lag(step) OVER (PARTITION BY user_session ORDER BY event_time, place, step) AS before FROM steps
),
paths AS (
    SELECT string_agg(step, ' > ' ORDER BY event_time, place, step) AS path
    FROM marked WHERE step IS DISTINCT FROM before GROUP BY user_session
)
SELECT path, count(*) AS sessions, 100.0 * count(*) / (SELECT count(*) FROM paths) AS pct_of_sessions
FROM paths GROUP BY path HAVING count(*) * {ONE_IN} >= (SELECT count(*) FROM paths)
"""
