"""Buyer value reports: value segments by spend percentiles and revenue
concentration by spend tenths.

Buyers are ordered and cut without moving them into one task: see
``ranking.global_positions``. The spend percentiles are exact continuous
percentiles from the same distributed ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewise.functions.numeric import div_round, money, pct, sql_div, sql_pct
from stagewise.operators.clean import CLEAN_EVENTS_SQL
from stagewise.operators.activity import is_type
from stagewise.operators.ranking import exact_percentiles, global_positions, tile_of
from stagewise.schema import PURCHASE, VIEW
from stagewise.session import checkpointed

SEGMENTS = {
    "top": "Top 10% — high value",
    "mid": "Top 25% — mid value",
    "low": "Bottom 75% — low value",
}


def buyers(cp: DataFrame) -> DataFrame:
    """One row per user with a purchase row: spend, purchases, views, categories.

    One aggregation chain through (user, category), so the distinct
    categories come from the group count without a second pass and join.
    """
    per_cat = cp.groupBy("user_id", "category_code").agg(
        F.sum(F.when(is_type(PURCHASE), F.col("price"))).alias("spend"),
        F.count_if(is_type(PURCHASE)).alias("purchases"),
        F.count_if(is_type(VIEW)).alias("views"),
    )
    per_user = per_cat.groupBy("user_id").agg(
        F.sum("spend").alias("spend"),
        F.sum("purchases").alias("purchases"),
        F.sum("views").alias("views"),
        F.count("category_code").alias("categories"),
    )
    return per_user.filter(F.col("purchases") > 0).select(
        "user_id", money("spend").alias("spend"), "purchases", "views", "categories"
    )


def high_value_users(cp: DataFrame) -> DataFrame:
    """Buyers split at the 90th and 75th spend percentiles, with revenue shares.

    The buyer table is checkpointed once: both the percentile ranking and
    the segment split read it, so the events are cleaned and reduced once.
    """
    b = checkpointed(buyers(cp))
    cuts = exact_percentiles(b, "spend", [0.75, 0.90]).select(
        F.col("p0").alias("p75"), F.col("p1").alias("p90")
    )
    segment = (
        F.when(F.col("spend") >= F.col("p90"), SEGMENTS["top"])
        .when(F.col("spend") >= F.col("p75"), SEGMENTS["mid"])
        .otherwise(SEGMENTS["low"])
    )
    placed = b.crossJoin(F.broadcast(cuts)).withColumn("user_segment", segment)
    seg = placed.groupBy("user_segment").agg(
        F.count("*").alias("users"),
        F.sum("spend").alias("total_spend"),
        F.sum("purchases").alias("purchases"),
        F.sum("views").alias("views"),
        F.sum("categories").alias("categories"),
    )
    everything = Window.partitionBy()
    return seg.select(
        "user_segment",
        "users",
        div_round("total_spend", "users", 2).alias("avg_spend"),
        money("total_spend").alias("total_spend"),
        pct("total_spend", F.sum("total_spend").over(everything)).alias("pct_of_revenue"),
        div_round("purchases", "users", 1).alias("avg_purchases"),
        div_round("views", "users", 0).alias("avg_views"),
        div_round("categories", "users", 1).alias("avg_categories"),
    ).orderBy(F.desc("avg_spend"))


def revenue_concentration(cp: DataFrame, buckets: int = 10) -> DataFrame:
    """Share of revenue held by each tenth of buyers ranked by spend."""
    b = buyers(cp).select("user_id", "spend")
    ranked = global_positions(b, [F.col("spend").desc(), F.col("user_id").asc()])
    total = ranked.agg(F.count("*").alias("n_buyers"))
    tiled = ranked.crossJoin(F.broadcast(total)).withColumn(
        "decile", tile_of(F.col("pos_end"), F.col("n_buyers"), buckets)
    )
    per = tiled.groupBy("decile").agg(
        F.count("*").alias("users"), F.sum("spend").alias("decile_revenue")
    )
    return decile_shares(per)


def decile_shares(per: DataFrame) -> DataFrame:
    """Each tenth's share of revenue and the running share, from per-tenth
    buyers and revenue (one row per tenth)."""
    running = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return per.select(
        "decile",
        "users",
        money("decile_revenue").alias("decile_revenue"),
        pct("decile_revenue", F.sum("decile_revenue").over(everything)).alias("pct_of_revenue"),
        pct(F.sum("decile_revenue").over(running), F.sum("decile_revenue").over(everything)).alias(
            "cumulative_pct"
        ),
    ).orderBy("decile")


_BUYERS_SQL = CLEAN_EVENTS_SQL + """,
buyers AS (
    SELECT user_id, sum(price) FILTER (WHERE event_type = 'purchase') AS spend,
           count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
           count(*) FILTER (WHERE event_type = 'view') AS views,
           count(DISTINCT category_code) AS categories
    FROM cp GROUP BY user_id HAVING count(*) FILTER (WHERE event_type = 'purchase') > 0
)"""

# SQL of buyer value segments at the 75th and 90th spend percentiles.
HIGH_VALUE_USERS_SQL = _BUYERS_SQL + f""",
cuts AS (
    SELECT quantile_cont(CAST(spend AS DOUBLE), 0.75) AS p75,
           quantile_cont(CAST(spend AS DOUBLE), 0.90) AS p90
    FROM buyers
),
placed AS (
    SELECT b.*, CASE WHEN spend >= p90 THEN '{SEGMENTS["top"]}'
                     WHEN spend >= p75 THEN '{SEGMENTS["mid"]}'
                     ELSE '{SEGMENTS["low"]}' END AS user_segment
    FROM buyers b, cuts
)
SELECT user_segment, count(*) AS users,
       {sql_div('sum(spend)', 'count(*)', 2)} AS avg_spend,
       sum(spend) AS total_spend,
       {sql_pct('sum(spend)', 'sum(sum(spend)) OVER ()')} AS pct_of_revenue,
       {sql_div('sum(purchases)', 'count(*)', 1)} AS avg_purchases,
       {sql_div('sum(views)', 'count(*)', 0)} AS avg_views,
       {sql_div('sum(categories)', 'count(*)', 1)} AS avg_categories
FROM placed GROUP BY user_segment
"""

# SQL of revenue held by each tenth of buyers ranked by spend.
REVENUE_CONCENTRATION_SQL = _BUYERS_SQL + f""",
tiled AS (SELECT spend, ntile(10) OVER (ORDER BY spend DESC, user_id ASC) AS decile FROM buyers),
per AS (SELECT CAST(decile AS INTEGER) AS decile, count(*) AS users, sum(spend) AS decile_revenue
        FROM tiled GROUP BY decile)
SELECT decile, users, decile_revenue,
       {sql_pct('decile_revenue', 'sum(decile_revenue) OVER ()')} AS pct_of_revenue,
       {sql_pct('sum(decile_revenue) OVER (ORDER BY decile ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)',
                'sum(decile_revenue) OVER ()')} AS cumulative_pct
FROM per ORDER BY decile
"""
