"""Repeat purchase: how many buyers of a brand come back for it, and how
many weeks pass between a buyer's purchases in a category. Also how soon
users buy at all.

A buyer of a brand repeats when they bought it in at least two different
weeks (Monday weeks, UTC), i.e. bought it again in a week after their
first. Brand names are compared trimmed and in lower case, so ``Samsung``
and ``samsung `` are one brand; purchases without a brand are left out.

Two aggregations with map-side partial aggregation do the work: (brand,
buyer) keeps the first and last purchase week, then (brand) counts buyers
and repeaters. A brand or buyer with a large share of the purchases is
folded to one row per map task before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewise.functions.numeric import money, pct, sql_div, sql_pct
from stagewise.operators.activity import is_type
from stagewise.operators.attribution import NO_TIER
from stagewise.operators.clean import CLEAN_EVENTS_SQL
from stagewise.operators.sessions import seconds_summary
from stagewise.schema import BRAND_FILL, CATEGORY_FILL, PURCHASE

#: Microseconds of a day.
DAY = 86_400_000_000


def brand_key(brand):
    """Brand as compared across events: trimmed, lower case."""
    return F.lower(F.trim(brand))


def brand_repeat_purchase_rate(cp: DataFrame) -> DataFrame:
    """Per brand: buyers, buyers who bought it again in a later week, the
    repeat rate, purchases and revenue; most buyers first."""
    bought = cp.filter(is_type(PURCHASE)).select(
        brand_key(F.col("brand")).alias("brand"), "user_id", "event_week", "price"
    )
    bought = bought.filter((F.col("brand") != F.lit(BRAND_FILL)) & (F.col("brand") != F.lit("")))
    per_buyer = bought.groupBy("brand", "user_id").agg(
        F.min("event_week").alias("first_week"),
        F.max("event_week").alias("last_week"),
        F.count("*").alias("purchases"),
        F.sum("price").alias("revenue"),
    )
    per_brand = per_buyer.groupBy("brand").agg(
        F.count("*").alias("buyers"),
        F.count_if(F.col("last_week") > F.col("first_week")).alias("repeat_buyers"),
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"),
    )
    return per_brand.select(
        "brand",
        "buyers",
        "repeat_buyers",
        pct("repeat_buyers", "buyers").alias("repeat_rate_pct"),
        "purchases",
        money("revenue").alias("revenue"),
    ).orderBy(F.desc("buyers"), "brand")


def repeat_purchase_interval(cp: DataFrame) -> DataFrame:
    """Per category: buyers, buyers who bought it in two or more weeks, and
    the mean, exact median and 90th percentile of days between a buyer's
    consecutive purchase weeks in that category.

    Purchases are first reduced to distinct (category, buyer, week) rows;
    the gap to the previous week is a window over one buyer's weeks in one
    category, at most one row per week of the data.
    """
    weeks = (
        cp.filter(
            is_type(PURCHASE)
            & (F.col("category_code") != F.lit(CATEGORY_FILL))
            & F.col("event_week").isNotNull()
        )
        .select("category_code", "user_id", "event_week")
        .distinct()
    )
    previous = F.lag("event_week").over(
        Window.partitionBy("category_code", "user_id").orderBy("event_week")
    )
    gaps = weeks.withColumn("gap_days", F.datediff("event_week", previous))
    per_buyer = gaps.groupBy("category_code", "user_id").agg(F.count("*").alias("weeks"))
    buyers = per_buyer.groupBy("category_code").agg(
        F.count("*").alias("buyers"),
        F.count_if(F.col("weeks") >= 2).alias("repeat_buyers"),
    )
    freq = (
        gaps.filter(F.col("gap_days").isNotNull())
        .groupBy("category_code", "gap_days")
        .agg(F.count("*").alias("n"))
    )
    summary = seconds_summary(freq, "category_code", "gap_days")
    return (
        buyers.join(summary, "category_code", "left")
        .select(
            "category_code",
            "buyers",
            "repeat_buyers",
            pct("repeat_buyers", "buyers").alias("repeat_rate_pct"),
            F.coalesce(F.col("rows"), F.lit(0)).alias("intervals"),
            F.col("mean").alias("avg_gap_days"),
            F.col("median").alias("median_gap_days"),
            F.col("p90").alias("p90_gap_days"),
        )
        .orderBy(F.desc("repeat_buyers"), F.desc("buyers"), "category_code")
    )


# SQL of the brand repeat purchase report over a relation named event_log.
BRAND_REPEAT_PURCHASE_RATE_SQL = CLEAN_EVENTS_SQL + f""",
bought AS (
    SELECT lower(trim(brand)) AS brand, user_id, event_week, price
    FROM cp WHERE event_type = '{PURCHASE}'
),
per_buyer AS (
    SELECT brand, user_id, min(event_week) AS first_week, max(event_week) AS last_week,
           count(*) AS purchases, sum(price) AS revenue
    FROM bought WHERE brand <> '{BRAND_FILL}' AND brand <> ''
    GROUP BY brand, user_id
),
per_brand AS (
    SELECT brand, count(*) AS buyers,
           count(*) FILTER (WHERE last_week > first_week) AS repeat_buyers,
           sum(purchases) AS purchases, sum(revenue) AS revenue
    FROM per_buyer GROUP BY brand
)
SELECT brand, buyers, repeat_buyers, {sql_pct("repeat_buyers", "buyers")} AS repeat_rate_pct,
       purchases, CAST(revenue AS DECIMAL(18, 2)) AS revenue
FROM per_brand ORDER BY buyers DESC, brand
"""

# SQL of the repeat purchase interval report over a relation named event_log.
REPEAT_PURCHASE_INTERVAL_SQL = CLEAN_EVENTS_SQL + f""",
weeks AS (
    SELECT DISTINCT category_code, user_id, event_week
    FROM cp WHERE event_type = '{PURCHASE}' AND category_code <> '{CATEGORY_FILL}'
      AND event_week IS NOT NULL
),
gaps AS (
    SELECT *, event_week - lag(event_week) OVER (
        PARTITION BY category_code, user_id ORDER BY event_week) AS gap_days
    FROM weeks
),
buyers AS (
    SELECT category_code, count(*) AS buyers, count(*) FILTER (WHERE w >= 2) AS repeat_buyers
    FROM (SELECT category_code, user_id, count(*) AS w FROM gaps GROUP BY category_code, user_id)
    GROUP BY category_code
),
summary AS (
    SELECT category_code, count(*) AS intervals, sum(gap_days) AS total,
           quantile_cont(gap_days, 0.5) AS p50, quantile_cont(gap_days, 0.9) AS p90
    FROM gaps WHERE gap_days IS NOT NULL GROUP BY category_code
)
SELECT b.category_code, b.buyers, b.repeat_buyers,
       {sql_pct("b.repeat_buyers", "b.buyers")} AS repeat_rate_pct,
       coalesce(s.intervals, 0) AS intervals,
       {sql_div("s.total", "s.intervals", 1)} AS avg_gap_days,
       round(CAST(s.p50 AS DECIMAL(38, 8)), 1) AS median_gap_days,
       round(CAST(s.p90 AS DECIMAL(38, 8)), 1) AS p90_gap_days
FROM buyers b LEFT JOIN summary s ON s.category_code = b.category_code
ORDER BY repeat_buyers DESC, buyers DESC, category_code
"""


def purchase_timing_curves(cp: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Share of users who have bought by each day after their first event, per loyalty tier.

    Users who came late have had less time to buy, and counting them as lost would make every
    tier look slow. So a user counts for as long as they were seen without buying: each
    day compares those who bought on it with those still ``at_risk``, and the shares of
    days passed without a purchase are multiplied. One row per tier and day on which
    somebody bought.
    """
    timed = cp.filter(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
    bought_at = F.min(F.when(F.col("event_type") == PURCHASE, F.col("event_time")))
    users = timed.groupBy("user_id").agg(F.min("event_time").alias("first"), bought_at.alias("bought_at"))
    last = timed.agg(F.max("event_time").alias("last"))
    seen = F.unix_micros(F.coalesce("bought_at", "last")) - F.unix_micros("first")
    lengths = (
        users.join(shoppers.select("user_id", "loyalty_tier"), "user_id", "left")
        .crossJoin(last)
        .groupBy(F.coalesce("loyalty_tier", F.lit(NO_TIER)).alias("loyalty_tier"), F.floor(seen / DAY).cast("int").alias("day"))
        .agg(F.count("*").alias("users"), F.count("bought_at").alias("bought"))
    )
    # One row for each tier and length in days from here on.
    tier = Window.partitionBy("loyalty_tier").orderBy("day")
    longer = Window.partitionBy("loyalty_tier").orderBy(F.desc("day"))
    waiting = 1 - F.col("bought") / F.col("at_risk")
    return (
        lengths.withColumn("at_risk", F.sum("users").over(longer))
        .withColumn("bought_share", 1 - F.product(waiting).over(tier))
        .filter("bought > 0")
        .select("loyalty_tier", "day", "at_risk", "bought", "bought_share")
    )


# SQL of the share of users who have bought by each day after their first event.
PURCHASE_TIMING_CURVES_SQL = CLEAN_EVENTS_SQL + f""",
timed AS (SELECT * FROM cp WHERE event_time IS NOT NULL AND user_id IS NOT NULL),
users AS (
    SELECT user_id, min(event_time) AS first, min(event_time) FILTER (WHERE event_type = '{PURCHASE}') AS bought_at
    FROM timed GROUP BY user_id
),
lengths AS (
    SELECT coalesce(loyalty_tier, '{NO_TIER}') AS loyalty_tier, bought_at IS NOT NULL AS bought,
           (epoch_us(coalesce(bought_at, (SELECT max(event_time) FROM timed))) - epoch_us(first)) // {DAY} AS day
    FROM users LEFT JOIN shoppers USING (user_id)
),
days AS (
    SELECT a.loyalty_tier, a.day, count(*) AS at_risk, count(*) FILTER (WHERE b.bought AND b.day = a.day) AS bought
    FROM (SELECT DISTINCT loyalty_tier, day FROM lengths WHERE bought) a
    JOIN lengths b ON a.loyalty_tier = b.loyalty_tier AND b.day >= a.day GROUP BY ALL
)
SELECT loyalty_tier, day::INT AS day, at_risk, bought,
       1 - product(1 - bought / at_risk) OVER (PARTITION BY loyalty_tier ORDER BY day) AS bought_share
FROM days
"""
