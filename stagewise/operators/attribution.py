"""Attribution of events to sessions, shoppers and paid channels.

Events are first reduced to one row per session (or per user) and only
that reduced table is joined with the visit or shopper table. The join runs
on the dimension key with both sides shuffled on it; adaptive execution
turns it into a broadcast join when a side turns out small at run time.
The weekly channel spend table is tiny and joined after aggregation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewise.functions.numeric import div_round, money, pct, sql_div, sql_pct
from stagewise.operators.clean import CLEAN_EVENTS_SQL
from stagewise.operators.activity import type_counts

UNATTRIBUTED = "unattributed"
NO_TIER = "none"


def session_conversion_by(cp: DataFrame, visits: DataFrame, attribute: str) -> DataFrame:
    """Session conversion and revenue per value of a visits attribute."""
    sessions = cp.groupBy("user_session").agg(*type_counts())
    dims = visits.select("user_session", attribute)
    joined = sessions.join(dims, "user_session", "left").withColumn(
        attribute, F.coalesce(F.col(attribute), F.lit(UNATTRIBUTED))
    )
    grouped = joined.groupBy(attribute).agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("cart_rows") > 0).alias("cart_sessions"),
        F.count_if(F.col("purchase_rows") > 0).alias("purchase_sessions"),
        F.sum("purchase_rows").alias("purchases"),
        F.sum("revenue").alias("revenue"),
    )
    return grouped.select(
        attribute,
        "sessions",
        "cart_sessions",
        "purchase_sessions",
        "purchases",
        money(F.coalesce(F.col("revenue"), F.lit(0))).alias("revenue"),
        pct("cart_sessions", "sessions").alias("cart_rate_pct"),
        pct("purchase_sessions", "sessions").alias("purchase_rate_pct"),
    ).orderBy(F.desc("sessions"), attribute)


def conversion_by_traffic_source(cp: DataFrame, visits: DataFrame) -> DataFrame:
    return session_conversion_by(cp, visits, "traffic_source")


def conversion_by_device(cp: DataFrame, visits: DataFrame) -> DataFrame:
    return session_conversion_by(cp, visits, "device_type")


def conversion_by_loyalty_tier(cp: DataFrame, shoppers: DataFrame) -> DataFrame:
    """User purchase rate and revenue per loyalty tier of the shopper profile."""
    users = cp.groupBy("user_id").agg(*type_counts())
    tiers = shoppers.select("user_id", "loyalty_tier")
    joined = users.join(tiers, "user_id", "left").withColumn(
        "loyalty_tier", F.coalesce(F.col("loyalty_tier"), F.lit(NO_TIER))
    )
    grouped = joined.groupBy("loyalty_tier").agg(
        F.count("*").alias("users"),
        F.count_if(F.col("purchase_rows") > 0).alias("purchasers"),
        F.sum("revenue").alias("revenue"),
    )
    return grouped.select(
        "loyalty_tier",
        "users",
        "purchasers",
        pct("purchasers", "users").alias("purchase_rate_pct"),
        money(F.coalesce(F.col("revenue"), F.lit(0))).alias("revenue"),
        div_round(F.coalesce(F.col("revenue"), F.lit(0)), "users", 2).alias("revenue_per_user"),
    ).orderBy(F.desc("users"), "loyalty_tier")


def channel_roi_weekly(cp: DataFrame, visits: DataFrame, spend: DataFrame) -> DataFrame:
    """Weekly return on ad spend per paid channel, by the session's traffic source."""
    bought = cp.filter(F.col("event_type") == "purchase")
    per_session = bought.groupBy("user_session", "event_week").agg(
        F.count("*").alias("purchases"), F.sum("price").alias("revenue")
    )
    sources = visits.select("user_session", "traffic_source")
    per_channel = (
        per_session.join(sources, "user_session")
        .groupBy(F.col("event_week").alias("week_start"), F.col("traffic_source").alias("channel"))
        .agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
    )
    weekly_spend = (
        spend.dropDuplicates()
        .groupBy("week_start", "channel")
        .agg(F.sum("spend_usd").alias("spend_usd"))
    )
    joined = weekly_spend.join(per_channel, ["week_start", "channel"], "left")
    revenue = F.coalesce(F.col("revenue"), F.lit(0))
    purchases = F.coalesce(F.col("purchases"), F.lit(0))
    return joined.select(
        "week_start",
        "channel",
        money("spend_usd").alias("spend_usd"),
        purchases.cast("bigint").alias("purchases"),
        money(revenue).alias("revenue"),
        div_round(revenue, "spend_usd", 2).alias("roas"),
        div_round("spend_usd", purchases, 2).alias("cost_per_purchase"),
    ).orderBy("week_start", "channel")


def _session_starts(timed: DataFrame, visits: DataFrame) -> DataFrame:
    """When each session of a user began, where it came from, and whether it ``bought``."""
    return (
        timed.groupBy("user_id", "user_session")
        .agg(F.min("event_time").alias("time"), F.max(F.col("event_type") == "purchase").alias("bought"))
        .join(visits.select("user_session", "traffic_source"), "user_session", "left")
        .withColumn("traffic_source", F.coalesce("traffic_source", F.lit(UNATTRIBUTED)))
    )


def multi_touch_attribution(cp: DataFrame, visits: DataFrame) -> DataFrame:
    """Purchase revenue per traffic source by first touch, last touch and even split.

    A purchase is touched by every session of its user that started no later. Sessions
    and purchases are laid on one time line per user: running counts and sums over
    it give every session its credit, so purchases are never multiplied by sessions.
    """
    timed = cp.filter(F.col("event_time").isNotNull())
    starts = _session_starts(timed, visits).drop("bought")
    bought = (
        timed.filter(F.col("event_type") == "purchase")
        .groupBy("user_id", F.col("event_time").alias("time"))
        .agg(F.sum("price").alias("revenue"), F.count("*").alias("purchases"))
    )
    # At equal times a session comes before the purchases that it touches.
    is_start = F.col("user_session").isNotNull()
    users = Window.partitionBy("user_id")
    so_far = users.orderBy("time", F.asc_nulls_last("user_session")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # What is yet to come is what a reversed line has seen: running sums, not a new sum for each row.
    later = users.orderBy(F.desc("time"), F.desc_nulls_first("user_session")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    of_source = Window.partitionBy("user_id", "traffic_source").orderBy("touch_no")
    touches = (
        starts.unionByName(bought, allowMissingColumns=True)
        .withColumn("touch_no", F.count("user_session").over(so_far))
        .withColumn("last_source", F.last("traffic_source", ignorenulls=True).over(so_far))
        .withColumn("share", F.col("revenue").cast("double") / F.col("touch_no"))
        .withColumn("later_share", F.sum("share").over(later))
        .withColumn("later_revenue", F.sum("revenue").over(later))
        .withColumn("later_purchases", F.sum("purchases").over(later))
        .withColumn("of_source_no", F.row_number().over(of_source))
    )
    totals = touches.groupBy(F.col("last_source").alias("traffic_source")).agg(
        F.sum(F.when(is_start & (F.col("touch_no") == 1), F.col("later_revenue"))).alias("first"),
        F.sum("revenue").alias("last"),
        F.sum(F.when(is_start, F.col("later_share"))).alias("even"),
        F.sum(F.when(is_start & (F.col("of_source_no") == 1), F.col("later_purchases"))).alias("touched"),
    )
    return totals.filter(F.col("touched") > 0).select(
        "traffic_source",
        money(F.coalesce("first", F.lit(0))).alias("first_touch_revenue"),
        money(F.coalesce("last", F.lit(0))).alias("last_touch_revenue"),
        F.col("even").alias("even_revenue"),
        F.col("touched").alias("purchases_touched"),
    )


def source_steps(cp: DataFrame, visits: DataFrame) -> DataFrame:
    """Steps along the paths that sessions form, by where they lead: ``source``, ``target``, ``steps``.

    A user's sessions follow each other. One that buys ends its path, and the next begins a new one. The
    source of first steps is missing. The last step's ``target`` is missing too, and ``bought`` says how it ended.
    """
    line = Window.partitionBy("user_id").orderBy("time", "user_session")
    sessions = (
        _session_starts(cp.filter(F.col("event_time").isNotNull()), visits)
        .withColumn("before", F.when(~F.lag("bought").over(line), F.lag("traffic_source").over(line)))
        .withColumn("ends", F.col("bought") | F.lead("user_session").over(line).isNull())
    )
    step = F.struct(F.col("before").alias("source"), F.col("traffic_source").alias("target"), F.lit(None).cast("boolean").alias("bought"))
    end = F.struct(F.col("traffic_source").alias("source"), F.lit(None).cast("string").alias("target"), "bought")
    taken = sessions.select(F.explode(F.when(F.col("ends"), F.array(step, end)).otherwise(F.array(step))).alias("step"))
    return taken.groupBy("step.source", "step.target", "step.bought").agg(F.count("*").alias("steps"))


def removal_effects(steps: list[tuple[str | None, str | None, bool | None, int]]) -> dict[str, float | None]:
    """The share of purchases that would be lost without each source.

    Paths are taken for a chain whose next step depends on the current source only. Without a source,
    every step into it is a lost customer. Nothing is known where nobody bought.
    """
    names = sorted({target for _, target, _, _ in steps if target is not None})
    place = {name: k for k, name in enumerate(names, 1)} | {None: 0}
    moves, buys = np.zeros((len(place), len(place))), np.zeros(len(place))
    leaving = np.zeros(len(place))
    for source, target, bought, n in steps:
        leaving[place[source]] += n
        if target is not None:
            moves[place[source], place[target]] += n
        elif bought:
            buys[place[source]] += n
    leaving = np.maximum(leaving, 1)
    moves, buys = moves / leaving[:, None], buys / leaving

    def purchase_chance(moves: np.ndarray) -> float:
        return np.linalg.solve(np.eye(len(place)) - moves, buys)[0]

    if not buys.any():
        return dict.fromkeys(names)
    chance = purchase_chance(moves)
    without = (np.where(np.arange(len(place)) == place[name], 0, moves) for name in names)
    return {name: float(1 - purchase_chance(left) / chance) for name, left in zip(names, without, strict=True)}


def markov_attribution(cp: DataFrame, visits: DataFrame) -> DataFrame:
    """Purchase revenue by how many purchases would be lost without each traffic source.

    Per source: its ``sessions``, its ``removal_effect``, and its ``revenue``, all revenue
    dealt out in proportion to the effects. Steps are counted on the cluster; what comes back
    is one count for each pair of sources.
    """
    steps = [tuple(row) for row in source_steps(cp, visits).collect()]
    effects = removal_effects(steps)
    total = sum(effect or 0.0 for effect in effects.values())
    rows = [
        (name, sum(n for _, target, _, n in steps if target == name), effect, effect / total if total else 0.0)
        for name, effect in effects.items()
    ]
    shares = cp.sparkSession.createDataFrame(
        rows, "traffic_source string, sessions bigint, removal_effect double, share double"
    )
    bought = cp.filter((F.col("event_type") == "purchase") & F.col("event_time").isNotNull())
    revenue = bought.agg(F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("all_revenue"))
    return shares.crossJoin(revenue).select(
        "traffic_source", "sessions", "removal_effect", (F.col("all_revenue") * F.col("share")).alias("revenue")
    )


def session_conversion_sql(attribute: str) -> str:
    """SQL of session conversion per value of a visits attribute."""
    return CLEAN_EVENTS_SQL + f""",
sessions AS (
    SELECT user_session,
           count(*) FILTER (WHERE event_type = 'cart') AS c,
           count(*) FILTER (WHERE event_type = 'purchase') AS p,
           sum(price) FILTER (WHERE event_type = 'purchase') AS rev
    FROM cp GROUP BY user_session
),
attributed AS (
    SELECT coalesce(v.{attribute}, '{UNATTRIBUTED}') AS {attribute}, s.*
    FROM sessions s LEFT JOIN visits v USING (user_session)
)
SELECT {attribute}, count(*) AS sessions, count(*) FILTER (WHERE c > 0) AS cart_sessions,
       count(*) FILTER (WHERE p > 0) AS purchase_sessions, sum(p) AS purchases,
       coalesce(sum(rev), 0) AS revenue,
       {sql_pct('count(*) FILTER (WHERE c > 0)', 'count(*)')} AS cart_rate_pct,
       {sql_pct('count(*) FILTER (WHERE p > 0)', 'count(*)')} AS purchase_rate_pct
FROM attributed GROUP BY {attribute}
"""


# SQL of session conversion by traffic source and by device.
CONVERSION_BY_TRAFFIC_SOURCE_SQL = session_conversion_sql("traffic_source")
CONVERSION_BY_DEVICE_SQL = session_conversion_sql("device_type")

# SQL of user conversion and revenue by loyalty tier.
CONVERSION_BY_LOYALTY_TIER_SQL = CLEAN_EVENTS_SQL + f""",
per_user AS (
    SELECT user_id, count(*) FILTER (WHERE event_type = 'purchase') AS p,
           sum(price) FILTER (WHERE event_type = 'purchase') AS rev
    FROM cp GROUP BY user_id
),
tiered AS (
    SELECT coalesce(s.loyalty_tier, '{NO_TIER}') AS loyalty_tier, u.*
    FROM per_user u LEFT JOIN shoppers s USING (user_id)
)
SELECT loyalty_tier, count(*) AS users, count(*) FILTER (WHERE p > 0) AS purchasers,
       {sql_pct('count(*) FILTER (WHERE p > 0)', 'count(*)')} AS purchase_rate_pct,
       coalesce(sum(rev), 0) AS revenue,
       {sql_div('coalesce(sum(rev), 0)', 'count(*)', 2)} AS revenue_per_user
FROM tiered GROUP BY loyalty_tier
"""

# SQL of weekly return on ad spend per paid channel.
CHANNEL_ROI_WEEKLY_SQL = CLEAN_EVENTS_SQL + f""",
spend AS (
    SELECT week_start, channel, sum(spend_usd) AS spend_usd
    FROM (SELECT DISTINCT * FROM channel_spend) GROUP BY week_start, channel
),
bought AS (
    SELECT cp.event_week AS week_start, v.traffic_source AS channel,
           count(*) AS purchases, sum(cp.price) AS revenue
    FROM cp JOIN visits v USING (user_session)
    WHERE cp.event_type = 'purchase' GROUP BY 1, 2
)
SELECT s.week_start, s.channel, s.spend_usd, coalesce(b.purchases, 0) AS purchases,
       coalesce(b.revenue, 0) AS revenue,
       {sql_div('coalesce(b.revenue, 0)', 's.spend_usd', 2)} AS roas,
       {sql_div('s.spend_usd', 'coalesce(b.purchases, 0)', 2)} AS cost_per_purchase
FROM spend s LEFT JOIN bought b ON s.week_start = b.week_start AND s.channel = b.channel
"""

# SQL of purchase revenue by first touch, last touch and even split.
MULTI_TOUCH_ATTRIBUTION_SQL = CLEAN_EVENTS_SQL + f""",
timed AS (SELECT * FROM cp WHERE event_time IS NOT NULL),
starts AS (SELECT user_id, user_session, min(event_time) AS start FROM timed GROUP BY ALL),
bought AS (
    SELECT row_number() OVER () AS purchase, user_id, event_time, price
    FROM timed WHERE event_type = 'purchase'
),
touches AS (
    SELECT b.purchase, b.price, coalesce(v.traffic_source, '{UNATTRIBUTED}') AS traffic_source,
           row_number() OVER (PARTITION BY purchase ORDER BY start, s.user_session) AS touch_no,
           count(*) OVER (PARTITION BY purchase) AS n
    FROM bought b JOIN starts s ON b.user_id = s.user_id AND s.start <= b.event_time
    LEFT JOIN visits v ON v.user_session = s.user_session
)
SELECT traffic_source, coalesce(sum(price) FILTER (WHERE touch_no = 1), 0) AS first_touch_revenue,
       coalesce(sum(price) FILTER (WHERE touch_no = n), 0) AS last_touch_revenue,
       sum(price::DOUBLE / n) AS even_revenue, count(DISTINCT purchase) AS purchases_touched
FROM touches GROUP BY traffic_source
"""
