"""Session reports: the time-ordered funnel, session length by outcome and
time from first view to first purchase.

The seven-stage funnel counts a unit at a stage when it has the stage's
rows at all. Within one session the order matters too: a session that
bought first and carted later did not go view -> cart -> purchase. The
ordered funnel counts a session at a stage only when its events happened
in that order (events in the same second count as in order; rows without
a time cannot be placed and count only in the any-order columns).

    stage  name                 sessions
    1      Session              all sessions
    2      View                 >= 1 view row
    3      Cart after view      a cart at or after the first view
    4      Purchase after cart  a purchase at or after such a cart

Stage 3 needs only the first view and last cart of each session. Stage 4
holds when some cart lies between the first view and the last purchase;
that is settled by joining the cart rows to the sessions that can still
qualify (one row each), so no session's events are ever gathered into a
list. All steps are aggregations or one equi-join on the session key; a
very long session is folded by partial aggregation before the shuffle, and
its events are dealt out over several tasks for the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.functions.numeric import div_round, money, pct, sql_div, sql_pct
from stagewise.operators.activity import is_type
from stagewise.operators.attribution import UNATTRIBUTED
from stagewise.operators.clean import CLEAN_EVENTS_SQL
from stagewise.operators.ranking import exact_percentiles
from stagewise.schema import CART, PRICE_FENCE, PURCHASE, VIEW
from stagewise.session import checkpointed, stored

ORDERED_STAGES = [
    # (number, name, in-order count column, any-order count column)
    (1, "Session", "sessions", "sessions"),
    (2, "View", "viewed", "viewed_any"),
    (3, "Cart after view", "carted_in_order", "carted_any"),
    (4, "Purchase after cart", "bought_in_order", "bought_any"),
]

# Outcome of a session, from its strongest action.
PURCHASED, ABANDONED, BROWSED = "purchased", "abandoned_cart", "browsed"

#: Tasks that share the events of one session in a join.
SALTS = 16


def _time_of(event_type: str):
    return F.when(is_type(event_type), F.col("event_time"))


def _salt() -> Column:
    """A number that deals the events of one session out over several tasks."""
    return F.pmod(F.xxhash64("event_time", "product_id", "user_id"), F.lit(SALTS)).alias("salt")


def _for_every_salt(per_session: DataFrame) -> DataFrame:
    """Rows per session, repeated so that each salt finds them."""
    salts = F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))
    return per_session.withColumn("salt", F.explode(salts))


def session_order_flags(cp: DataFrame) -> DataFrame:
    """One row per session: first view, last cart and last purchase times,
    any-order presence of each action, and whether the three happened in
    order."""
    per_session = cp.groupBy("user_session").agg(
        F.min(_time_of(VIEW)).alias("first_view"),
        F.max(_time_of(CART)).alias("last_cart"),
        F.max(_time_of(PURCHASE)).alias("last_purchase"),
        (F.count_if(is_type(VIEW)) > 0).alias("has_view"),
        (F.count_if(is_type(CART)) > 0).alias("has_cart"),
        (F.count_if(is_type(PURCHASE)) > 0).alias("has_purchase"),
    )
    candidates = per_session.filter(F.col("last_cart") >= F.col("first_view")).filter(
        F.col("last_purchase").isNotNull()
    )
    carts = cp.filter(is_type(CART) & F.col("event_time").isNotNull()).select(
        "user_session", _salt(), F.col("event_time").alias("cart_time")
    )
    spans = _for_every_salt(candidates.select("user_session", "first_view", "last_purchase"))
    in_order = (
        carts.join(spans, ["user_session", "salt"])
        .filter(F.col("cart_time").between(F.col("first_view"), F.col("last_purchase")))
        .groupBy("user_session")
        .agg(F.lit(True).alias("bought_in_order"))
    )
    return per_session.join(in_order, "user_session", "left").withColumn(
        "bought_in_order", F.coalesce(F.col("bought_in_order"), F.lit(False))
    )


def ordered_session_funnel(cp: DataFrame) -> DataFrame:
    """Four session stages counted in time order and in any order."""
    flags = session_order_flags(cp)
    viewed_any = F.col("has_view")
    carted_any = viewed_any & F.col("has_cart")
    counts = flags.agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("first_view").isNotNull()).alias("viewed"),
        F.count_if(viewed_any).alias("viewed_any"),
        F.count_if(F.col("last_cart") >= F.col("first_view")).alias("carted_in_order"),
        F.count_if(carted_any).alias("carted_any"),
        F.count_if(F.col("bought_in_order")).alias("bought_in_order"),
        F.count_if(carted_any & F.col("has_purchase")).alias("bought_any"),
    )
    rows = []
    prev = None
    for num, name, ordered, any_order in ORDERED_STAGES:
        rows.append(
            F.struct(
                F.lit(num).alias("stage_no"),
                F.lit(name).alias("stage_name"),
                F.col(ordered).alias("sessions_in_order"),
                F.col(any_order).alias("sessions_any_order"),
                (F.col(prev) if prev else F.lit(None).cast(T.LongType())).alias("prev_in_order"),
            )
        )
        prev = ordered
    stages = counts.select("sessions", F.inline(F.array(*rows)))
    return stages.select(
        "stage_no",
        "stage_name",
        "sessions_in_order",
        "sessions_any_order",
        (F.col("sessions_any_order") - F.col("sessions_in_order")).alias("out_of_order_sessions"),
        pct("sessions_in_order", "prev_in_order").alias("conversion_rate_pct"),
        pct("sessions_in_order", "sessions").alias("pct_of_sessions"),
    ).orderBy("stage_no")


def session_outcome(cp: DataFrame) -> DataFrame:
    """One row per session with its outcome: purchased, abandoned cart or browsed."""
    per_session = cp.groupBy("user_session").agg(
        F.count_if(is_type(CART)).alias("cart_rows"),
        F.count_if(is_type(PURCHASE)).alias("purchase_rows"),
    )
    outcome = (
        F.when(F.col("purchase_rows") > 0, F.lit(PURCHASED))
        .when(F.col("cart_rows") > 0, F.lit(ABANDONED))
        .otherwise(F.lit(BROWSED))
    )
    return per_session.select("user_session", outcome.alias("outcome"))


def seconds_summary(freq: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: rows, rows with a value, and the mean, exact median and
    90th percentile of ``value``, from a table of (group, value, n) counts.

    The count table is checkpointed once and read by both the means and
    the percentiles; it has one row per distinct value of each group.
    """
    freq = checkpointed(freq)
    v = F.col(value)
    stats = freq.groupBy(group).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(v.isNotNull(), F.col("n"))).alias("valued"),
        F.sum(v.cast(T.LongType()) * F.col("n")).alias("total"),
    )
    pcts = exact_percentiles(freq, value, [0.5, 0.9], scale=0, by=[group], weight="n")
    return stats.join(pcts, group, "left").select(
        group,
        "rows",
        F.coalesce(F.col("valued"), F.lit(0)).alias("valued"),
        div_round("total", "valued", 1).alias("mean"),
        F.round(F.col("p0"), 1).cast(T.DecimalType(18, 1)).alias("median"),
        F.round(F.col("p1"), 1).cast(T.DecimalType(18, 1)).alias("p90"),
    )


def session_duration_by_outcome(cp: DataFrame, visits: DataFrame) -> DataFrame:
    """Per outcome: sessions, sessions with a known length, and the mean,
    median and 90th percentile of ``visits.session_duration_sec``.

    Sessions without a visit row or without a length count in ``sessions``
    only. The median is exact and robust to the bot sessions that last
    days; the mean is not.
    """
    lengths = visits.select("user_session", "session_duration_sec")
    timed = session_outcome(cp).join(lengths, "user_session", "left")
    freq = timed.groupBy("outcome", "session_duration_sec").agg(F.count("*").alias("n"))
    summary = seconds_summary(freq, "outcome", "session_duration_sec")
    return summary.select(
        "outcome",
        F.col("rows").alias("sessions"),
        F.col("valued").alias("timed_sessions"),
        F.col("mean").alias("avg_duration_sec"),
        F.col("median").alias("median_duration_sec"),
        F.col("p90").alias("p90_duration_sec"),
        # The window spans the three outcome rows only.
        pct("rows", F.sum("rows").over(Window.partitionBy())).alias("pct_of_sessions"),
    ).orderBy(F.desc("sessions"), "outcome")


def view_to_purchase_seconds(cp: DataFrame) -> DataFrame:
    """Per session that bought after viewing: seconds from its first view to
    its first purchase at or after that view.

    One aggregation gives the first view of each session that bought no earlier; the
    purchase rows (few next to views) are joined to it on the session key and the first
    purchase not before the view is kept per session.
    """
    first_view = (
        cp.groupBy("user_session")
        .agg(F.min(_time_of(VIEW)).alias("first_view"), F.max(_time_of(PURCHASE)).alias("last_purchase"))
        .filter(F.col("last_purchase") >= F.col("first_view"))
        .drop("last_purchase")
    )
    purchases = cp.filter(is_type(PURCHASE) & F.col("event_time").isNotNull()).select(
        "user_session", _salt(), F.col("event_time").alias("purchase_time")
    )
    after = purchases.join(_for_every_salt(first_view), ["user_session", "salt"]).filter(
        F.col("purchase_time") >= F.col("first_view")
    )
    first_buy = after.groupBy("user_session").agg(
        F.min("first_view").alias("first_view"), F.min("purchase_time").alias("first_purchase")
    )
    return first_buy.select(
        "user_session",
        (F.unix_timestamp("first_purchase") - F.unix_timestamp("first_view")).alias("seconds"),
    )


def time_to_purchase_by_source(cp: DataFrame, visits: DataFrame) -> DataFrame:
    """Per traffic source of the session: sessions that bought after a view,
    and the mean, exact median and 90th percentile of seconds from first
    view to first purchase. Sessions without a visit row or source are
    ``unattributed``."""
    sources = visits.select("user_session", "traffic_source")
    timed = view_to_purchase_seconds(cp).join(sources, "user_session", "left").withColumn(
        "traffic_source", F.coalesce(F.col("traffic_source"), F.lit(UNATTRIBUTED))
    )
    freq = timed.groupBy("traffic_source", "seconds").agg(F.count("*").alias("n"))
    summary = seconds_summary(freq, "traffic_source", "seconds")
    return summary.select(
        "traffic_source",
        F.col("rows").alias("buying_sessions"),
        F.col("mean").alias("avg_seconds"),
        F.col("median").alias("median_seconds"),
        F.col("p90").alias("p90_seconds"),
    ).orderBy(F.desc("buying_sessions"), "traffic_source")


def flag_long_visits(visits: DataFrame) -> DataFrame:
    """``visits`` with ``is_long``: a duration above the upper quartile by over 1.5 interquartile ranges.

    A visit without a duration has no flag.
    """
    quartiles = exact_percentiles(visits, "session_duration_sec", [0.25, 0.75])
    fence = quartiles.select((F.col("p1") + F.lit(1.5).cast("decimal(2,1)") * (F.col("p1") - F.col("p0"))).alias("fence"))
    flagged = visits.join(F.broadcast(fence), how="left")
    return flagged.withColumn("is_long", F.col("session_duration_sec") > F.col("fence")).drop("fence")


def long_session_impact(clean: DataFrame, flagged_visits: DataFrame) -> DataFrame:
    """Events, funnel and revenue of long, normal and unknown sessions.

    Visits of outlying length are where automated traffic hides. Their events
    are counted apart, never removed.
    """
    clean_priced = (F.col("price") > 0) & (F.col("price") <= F.lit(PRICE_FENCE))
    per_user = clean.groupBy("user_session", "user_id").agg(
        F.count("*").alias("events"),
        F.count_if(is_type(VIEW)).alias("views"),
        F.count_if(is_type(CART)).alias("carts"),
        F.count_if(is_type(PURCHASE)).alias("purchases"),
        F.sum(F.when(is_type(PURCHASE) & clean_priced, F.col("price"))).alias("revenue"),
    )
    group = F.when(F.col("is_long"), "long").when(~F.col("is_long"), "normal").otherwise("unknown")
    placed = stored(
        per_user.join(flagged_visits.select("user_session", "is_long"), "user_session", "left")
        .withColumn("session_group", group)
        .drop("is_long"),
        "session-groups",
    )
    sums = [F.sum(c).alias(c) for c in ("events", "views", "carts", "purchases", "revenue")]
    sessions = placed.groupBy("session_group", "user_session").agg(*sums)
    totals = sessions.groupBy("session_group").agg(
        F.count("*").alias("sessions"), F.count_if(F.col("purchases") > 0).alias("buying"), *sums
    )
    users = placed.select("session_group", "user_id").distinct()
    users = users.groupBy("session_group").agg(F.count("user_id").alias("users"))
    return totals.join(users, "session_group").select(
        "session_group",
        "sessions",
        "users",
        "events",
        "views",
        "carts",
        "purchases",
        money(F.coalesce("revenue", F.lit(0))).alias("revenue"),
        pct("events", F.sum("events").over(Window.partitionBy())).alias("pct_of_events"),
        pct("buying", "sessions").alias("purchase_rate_pct"),
    )


# SQL of the share that long, normal and unknown sessions have in events and revenue.
LONG_SESSION_IMPACT_SQL = CLEAN_EVENTS_SQL + f""",
fence AS (
    SELECT q[2] + 1.5 * (q[2] - q[1]) AS fence
    FROM (SELECT quantile_cont(session_duration_sec, [0.25, 0.75]) AS q FROM visits)
),
placed AS (
    SELECT c.*, CASE WHEN session_duration_sec > fence THEN 'long'
                     WHEN session_duration_sec <= fence THEN 'normal' ELSE 'unknown' END AS session_group
    FROM clean c LEFT JOIN visits v ON v.user_session = c.user_session CROSS JOIN fence
)
SELECT session_group, count(DISTINCT user_session) AS sessions, count(DISTINCT user_id) AS users,
       count(*) AS events, count(*) FILTER (WHERE event_type = '{VIEW}') AS views,
       count(*) FILTER (WHERE event_type = '{CART}') AS carts,
       count(*) FILTER (WHERE event_type = '{PURCHASE}') AS purchases,
       coalesce(sum(price) FILTER (WHERE event_type = '{PURCHASE}' AND price > 0 AND price <= {PRICE_FENCE}), 0) AS revenue,
       {sql_pct("count(*)", "sum(count(*)) OVER ()")} AS pct_of_events,
       {sql_pct(f"count(DISTINCT user_session) FILTER (WHERE event_type = '{PURCHASE}')", "count(DISTINCT user_session)")}
           AS purchase_rate_pct
FROM placed GROUP BY session_group
"""

# SQL of the ordered session funnel over a relation named event_log.
ORDERED_SESSION_FUNNEL_SQL = CLEAN_EVENTS_SQL + f""",
per_session AS (
    SELECT user_session,
           min(CASE WHEN event_type = '{VIEW}' THEN event_time END) AS first_view,
           max(CASE WHEN event_type = '{CART}' THEN event_time END) AS last_cart,
           max(CASE WHEN event_type = '{PURCHASE}' THEN event_time END) AS last_purchase,
           bool_or(event_type = '{VIEW}') AS has_view,
           bool_or(event_type = '{CART}') AS has_cart,
           bool_or(event_type = '{PURCHASE}') AS has_purchase
    FROM cp GROUP BY user_session
),
flags AS (
    SELECT s.*, EXISTS (
        SELECT 1 FROM cp c
        WHERE c.user_session = s.user_session AND c.event_type = '{CART}'
          AND c.event_time >= s.first_view AND c.event_time <= s.last_purchase
    ) AS bought_in_order
    FROM per_session s
),
counts AS (
    SELECT count(*) AS sessions,
           count(first_view) AS viewed,
           count(*) FILTER (WHERE has_view) AS viewed_any,
           count(*) FILTER (WHERE last_cart >= first_view) AS carted_in_order,
           count(*) FILTER (WHERE has_view AND has_cart) AS carted_any,
           count(*) FILTER (WHERE bought_in_order) AS bought_in_order,
           count(*) FILTER (WHERE has_view AND has_cart AND has_purchase) AS bought_any
    FROM flags
),
stages AS (
    SELECT 1 AS stage_no, 'Session' AS stage_name, sessions AS i, sessions AS a,
           NULL::BIGINT AS prev, sessions FROM counts
    UNION ALL SELECT 2, 'View', viewed, viewed_any, sessions, sessions FROM counts
    UNION ALL SELECT 3, 'Cart after view', carted_in_order, carted_any, viewed, sessions FROM counts
    UNION ALL SELECT 4, 'Purchase after cart', bought_in_order, bought_any, carted_in_order,
                     sessions FROM counts
)
SELECT stage_no, stage_name, i AS sessions_in_order, a AS sessions_any_order,
       a - i AS out_of_order_sessions,
       {sql_pct("i", "prev")} AS conversion_rate_pct,
       {sql_pct("i", "sessions")} AS pct_of_sessions
FROM stages ORDER BY stage_no
"""

# SQL of session length by outcome over relations event_log and visits.
SESSION_DURATION_BY_OUTCOME_SQL = CLEAN_EVENTS_SQL + f""",
outcomes AS (
    SELECT user_session,
           CASE WHEN bool_or(event_type = '{PURCHASE}') THEN '{PURCHASED}'
                WHEN bool_or(event_type = '{CART}') THEN '{ABANDONED}'
                ELSE '{BROWSED}' END AS outcome
    FROM cp GROUP BY user_session
),
timed AS (
    SELECT o.outcome, v.session_duration_sec AS d
    FROM outcomes o LEFT JOIN visits v ON v.user_session = o.user_session
),
per_outcome AS (
    SELECT outcome, count(*) AS sessions, count(d) AS timed_sessions,
           sum(CAST(d AS BIGINT)) AS total_sec,
           quantile_cont(d, 0.5) AS p50, quantile_cont(d, 0.9) AS p90
    FROM timed GROUP BY outcome
)
SELECT outcome, sessions, timed_sessions,
       {sql_div("total_sec", "timed_sessions", 1)} AS avg_duration_sec,
       round(CAST(p50 AS DECIMAL(38, 8)), 1) AS median_duration_sec,
       round(CAST(p90 AS DECIMAL(38, 8)), 1) AS p90_duration_sec,
       {sql_pct("sessions", "sum(sessions) OVER ()")} AS pct_of_sessions
FROM per_outcome ORDER BY sessions DESC, outcome
"""

# SQL of time from first view to first purchase by traffic source, over
# relations event_log and visits.
TIME_TO_PURCHASE_BY_SOURCE_SQL = CLEAN_EVENTS_SQL + f""",
first_view AS (
    SELECT user_session, min(event_time) AS first_view
    FROM cp WHERE event_type = '{VIEW}' AND event_time IS NOT NULL GROUP BY user_session
),
first_buy AS (
    SELECT f.user_session,
           epoch(min(c.event_time)) - epoch(min(f.first_view)) AS seconds
    FROM first_view f JOIN cp c ON c.user_session = f.user_session
    WHERE c.event_type = '{PURCHASE}' AND c.event_time >= f.first_view
    GROUP BY f.user_session
),
timed AS (
    SELECT coalesce(v.traffic_source, '{UNATTRIBUTED}') AS traffic_source, b.seconds
    FROM first_buy b LEFT JOIN visits v ON v.user_session = b.user_session
)
SELECT traffic_source, count(*) AS buying_sessions,
       {sql_div("sum(seconds)", "count(seconds)", 1)} AS avg_seconds,
       round(CAST(quantile_cont(seconds, 0.5) AS DECIMAL(38, 8)), 1) AS median_seconds,
       round(CAST(quantile_cont(seconds, 0.9) AS DECIMAL(38, 8)), 1) AS p90_seconds
FROM timed GROUP BY traffic_source ORDER BY buying_sessions DESC, traffic_source
"""
