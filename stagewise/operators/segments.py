"""Segment reports: funnel, revenue and efficiency per category, brand,
price tier, hour and day type.

Each report aggregates the clean-priced rows to one row per (segment,
user), then to one row per segment. Only the per-segment table (bounded by
the number of distinct segment values) is ranked or averaged with
unpartitioned windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewise.functions.numeric import div_round, money, pct, sql_div, sql_pct
from stagewise.operators.clean import CLEAN_EVENTS_SQL
from stagewise.operators.activity import segment_funnel
from stagewise.schema import BRAND_FILL, CATEGORY_FILL, PURCHASE

MIN_VIEWERS = 1000
FILL_OF = {"category_code": CATEGORY_FILL, "brand": BRAND_FILL}


def _known(cp: DataFrame, dim: str) -> DataFrame:
    """Rows whose ``dim`` is a real value rather than the missing-value label."""
    fill = FILL_OF.get(dim)
    return cp if fill is None else cp.filter(F.col(dim) != F.lit(fill))


def _rates(viewers="viewers", carters="carters", purchasers="purchasers"):
    return [
        pct(carters, viewers).alias("view_to_cart_pct"),
        pct(purchasers, carters).alias("cart_to_purchase_pct"),
        pct(purchasers, viewers).alias("overall_conversion_pct"),
    ]


def dim_funnel(cp: DataFrame, dim: str, min_viewers: int = MIN_VIEWERS) -> DataFrame:
    """Per value of ``dim``: viewers, carters, purchasers, purchases, revenue."""
    seg = segment_funnel(_known(cp, dim), "user_id", [dim])
    return seg.filter(F.col("viewers") >= min_viewers)


def dropoff_by_category(cp: DataFrame, min_viewers: int = MIN_VIEWERS, top: int = 20) -> DataFrame:
    """Categories losing the most viewers before purchase."""
    seg = dim_funnel(cp, "category_code", min_viewers)
    out = seg.select(
        "category_code",
        "viewers",
        "carters",
        "purchasers",
        *_rates(),
        (F.col("viewers") - F.col("purchasers")).alias("total_dropoff"),
    )
    return out.orderBy(F.desc("total_dropoff"), "category_code").limit(top)


def dropoff_by_brand(cp: DataFrame, min_viewers: int = MIN_VIEWERS, top: int = 20) -> DataFrame:
    """Funnel rates of the most viewed brands."""
    seg = dim_funnel(cp, "brand", min_viewers)
    out = seg.select("brand", "viewers", "carters", "purchasers", *_rates())
    return out.orderBy(F.desc("viewers"), "brand").limit(top)


def segment_performance(
    cp: DataFrame, dim: str, min_viewers: int = MIN_VIEWERS, top: int = 15
) -> DataFrame:
    """Full funnel and revenue of the ``top`` values of ``dim`` by revenue."""
    return performance_from_counts(dim_funnel(cp, dim, min_viewers), dim, top)


def performance_from_counts(seg: DataFrame, dim: str, top: int = 15) -> DataFrame:
    """Rates, average price and revenue per viewer from per-segment counts,
    the ``top`` segments by revenue."""
    out = seg.select(
        dim,
        "viewers",
        "carters",
        "purchasers",
        "total_purchases",
        *_rates(),
        money("total_revenue").alias("total_revenue"),
        div_round("total_revenue", "total_purchases", 2).alias("avg_purchase_price"),
        div_round("total_revenue", "viewers", 2).alias("revenue_per_viewer"),
    )
    return out.orderBy(F.desc_nulls_first("total_revenue"), dim).limit(top)


QUADRANTS = {
    "star": "Star — high conv, high rev",
    "quick_win": "Quick win — high conv, low rev",
    "optimise": "Optimise — low conv, high rev",
    "deprioritise": "Deprioritise — low conv, low rev",
}


def category_quadrant(cp: DataFrame, min_viewers: int = MIN_VIEWERS, top: int = 20) -> DataFrame:
    """Top-revenue categories placed against the mean conversion and revenue."""
    seg = dim_funnel(cp, "category_code", min_viewers).select(
        "category_code",
        "viewers",
        "purchasers",
        pct("purchasers", "viewers").alias("conversion_pct"),
        money("total_revenue").alias("total_revenue"),
    )
    means = seg.agg(
        F.avg("conversion_pct").alias("avg_conv"), F.avg("total_revenue").alias("avg_rev")
    )
    hi_conv = F.col("conversion_pct") >= F.col("avg_conv")
    hi_rev = F.col("total_revenue") >= F.col("avg_rev")
    quadrant = (
        F.when(hi_conv & hi_rev, QUADRANTS["star"])
        .when(hi_conv, QUADRANTS["quick_win"])
        .when(hi_rev, QUADRANTS["optimise"])
        .otherwise(QUADRANTS["deprioritise"])
    )
    placed = seg.crossJoin(F.broadcast(means)).select(
        "category_code",
        "viewers",
        "purchasers",
        "conversion_pct",
        "total_revenue",
        quadrant.alias("performance_quadrant"),
    )
    return placed.orderBy(F.desc_nulls_first("total_revenue"), "category_code").limit(top)


def hourly_conversion(cp: DataFrame) -> DataFrame:
    """Users, purchasers, purchases and revenue by UTC hour."""
    timed = cp.filter(F.col("event_time").isNotNull())
    seg = segment_funnel(timed, "user_id", ["hour_of_day"])
    return seg.select(
        "hour_of_day",
        F.col("units").alias("unique_users"),
        "purchasers",
        "total_purchases",
        pct("purchasers", "units").alias("purchase_rate_pct"),
        money("total_revenue").alias("total_revenue"),
    ).orderBy("hour_of_day")


def weekend_vs_weekday(cp: DataFrame) -> DataFrame:
    """Weekend against weekday users, purchase rate, purchases and revenue."""
    typed = cp.withColumn(
        "day_type", F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday")
    )
    seg = segment_funnel(typed, "user_id", ["day_type"])
    return seg.select(
        "day_type",
        F.col("units").alias("unique_users"),
        "purchasers",
        pct("purchasers", "units").alias("purchase_rate_pct"),
        "total_purchases",
        money("total_revenue").alias("total_revenue"),
        div_round("total_revenue", "total_purchases", 2).alias("avg_purchase_price"),
    ).orderBy("day_type")


def revenue_by_price_tier(clean: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue per price tier; outliers kept, zero prices out.

    Every tier with a priced row is listed, bought from or not. Revenue per user spreads
    over all users of the tier, those who only viewed or carted included. Rows without a
    user count towards purchases and revenue.
    """
    bought = F.col("event_type") == PURCHASE
    per_user = clean.filter(F.col("price") > 0).groupBy("price_tier", "user_id").agg(
        F.count_if(bought).alias("purchases"), F.sum(F.when(bought, F.col("price"))).alias("revenue")
    )
    tiers = per_user.groupBy("price_tier").agg(
        F.sum("purchases").alias("total_purchases"),
        F.count_if((F.col("purchases") > 0) & F.col("user_id").isNotNull()).alias("unique_buyers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("total_revenue"),
        F.count("user_id").alias("users"),
    )
    return tier_shares(tiers)


def tier_shares(tiers: DataFrame) -> DataFrame:
    """Average price, share of all revenue and revenue per user from per-tier
    purchases, buyers, revenue and users (one row per tier)."""
    everything = Window.partitionBy()
    return tiers.select(
        "price_tier",
        "total_purchases",
        "unique_buyers",
        money("total_revenue").alias("total_revenue"),
        div_round("total_revenue", "total_purchases", 2).alias("avg_purchase_price"),
        pct("total_revenue", F.sum("total_revenue").over(everything)).alias(
            "pct_of_total_revenue"
        ),
        div_round("total_revenue", "users", 2).alias("revenue_per_user"),
    ).orderBy(F.desc("total_revenue"), "price_tier")


def segment_efficiency(
    cp: DataFrame, dim: str, min_viewers: int = MIN_VIEWERS, top: int = 15
) -> DataFrame:
    """Revenue per viewer and per purchase of the most efficient values of ``dim``."""
    seg = dim_funnel(cp, dim, min_viewers)
    exact_rpv = F.col("total_revenue").cast("decimal(20,2)") / F.col("viewers").cast(
        "decimal(20,2)"
    )
    by_efficiency = Window.orderBy(F.desc_nulls_first("exact_rpv"))
    ranked = seg.withColumn("exact_rpv", exact_rpv).withColumn(
        "efficiency_rank", F.rank().over(by_efficiency).cast("int")
    )
    out = ranked.select(
        dim,
        "viewers",
        F.col("total_purchases").alias("purchases"),
        money("total_revenue").alias("total_revenue"),
        div_round("total_revenue", "total_purchases", 2).alias("avg_price"),
        div_round("total_revenue", "viewers", 2).alias("revenue_per_viewer"),
        div_round("total_revenue", "total_purchases", 2).alias("revenue_per_purchase"),
        "efficiency_rank",
    )
    return out.orderBy(F.desc_nulls_first("revenue_per_viewer"), "efficiency_rank", dim).limit(top)


def category_brand_conversion(cp: DataFrame) -> DataFrame:
    """Funnel counts, revenue and conversion for every (category, brand) pair."""
    known = _known(_known(cp, "category_code"), "brand")
    seg = segment_funnel(known, "user_id", ["category_code", "brand"])
    return seg.select(
        "category_code",
        "brand",
        "viewers",
        "carters",
        "purchasers",
        money(F.coalesce(F.col("total_revenue"), F.lit(0))).alias("revenue"),
        pct("purchasers", "viewers").alias("overall_conversion_pct"),
    )


def approx_weekly_unique_users(cp: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per week, with exact row counts."""
    timed = cp.filter(F.col("event_time").isNotNull())
    return (
        timed.groupBy("event_week")
        .agg(
            F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
            F.count("*").alias("exact_events"),
        )
        .orderBy("event_week")
    )


def _dim_funnel_sql(dim: str, min_viewers: int, where: str | None = None) -> str:
    fill = FILL_OF.get(dim)
    keep = f"{dim} <> '{fill}'" if fill else "true"
    if where:
        keep = f"{keep} AND {where}"
    return CLEAN_EVENTS_SQL + f""",
per_user AS (
    SELECT {dim}, user_id,
           count(*) FILTER (WHERE event_type = 'view') AS v,
           count(*) FILTER (WHERE event_type = 'cart') AS c,
           count(*) FILTER (WHERE event_type = 'purchase') AS p,
           sum(price) FILTER (WHERE event_type = 'purchase') AS rev
    FROM cp WHERE {keep} GROUP BY {dim}, user_id
),
seg AS (
    SELECT {dim}, count(*) FILTER (WHERE v > 0) AS viewers,
           count(*) FILTER (WHERE c > 0) AS carters,
           count(*) FILTER (WHERE p > 0) AS purchasers,
           sum(p) AS total_purchases, sum(rev) AS total_revenue
    FROM per_user GROUP BY {dim}
    HAVING count(*) FILTER (WHERE v > 0) >= {min_viewers}
)"""


_RATES_SQL = f"""{sql_pct('carters', 'viewers')} AS view_to_cart_pct,
       {sql_pct('purchasers', 'carters')} AS cart_to_purchase_pct,
       {sql_pct('purchasers', 'viewers')} AS overall_conversion_pct"""


def dropoff_by_category_sql(min_viewers: int = MIN_VIEWERS, top: int = 20) -> str:
    return _dim_funnel_sql("category_code", min_viewers) + f"""
SELECT category_code, viewers, carters, purchasers, {_RATES_SQL},
       viewers - purchasers AS total_dropoff
FROM seg ORDER BY total_dropoff DESC, category_code LIMIT {top}
"""


def dropoff_by_brand_sql(min_viewers: int = MIN_VIEWERS, top: int = 20) -> str:
    return _dim_funnel_sql("brand", min_viewers) + f"""
SELECT brand, viewers, carters, purchasers, {_RATES_SQL}
FROM seg ORDER BY viewers DESC, brand LIMIT {top}
"""


def segment_performance_sql(dim: str, min_viewers: int = MIN_VIEWERS, top: int = 15) -> str:
    return _dim_funnel_sql(dim, min_viewers) + f"""
SELECT {dim}, viewers, carters, purchasers, total_purchases, {_RATES_SQL},
       total_revenue,
       {sql_div('total_revenue', 'total_purchases', 2)} AS avg_purchase_price,
       {sql_div('total_revenue', 'viewers', 2)} AS revenue_per_viewer
FROM seg ORDER BY total_revenue DESC NULLS FIRST, {dim} LIMIT {top}
"""


def category_quadrant_sql(min_viewers: int = MIN_VIEWERS, top: int = 20) -> str:
    return _dim_funnel_sql("category_code", min_viewers) + f""",
placed AS (
    SELECT category_code, viewers, purchasers,
           {sql_pct('purchasers', 'viewers')} AS conversion_pct, total_revenue
    FROM seg
),
means AS (SELECT avg(conversion_pct) AS avg_conv, avg(total_revenue) AS avg_rev FROM placed)
SELECT category_code, viewers, purchasers, conversion_pct, total_revenue,
       CASE WHEN conversion_pct >= avg_conv AND total_revenue >= avg_rev THEN '{QUADRANTS["star"]}'
            WHEN conversion_pct >= avg_conv THEN '{QUADRANTS["quick_win"]}'
            WHEN total_revenue >= avg_rev THEN '{QUADRANTS["optimise"]}'
            ELSE '{QUADRANTS["deprioritise"]}' END AS performance_quadrant
FROM placed, means ORDER BY total_revenue DESC NULLS FIRST, category_code LIMIT {top}
"""


def segment_efficiency_sql(dim: str, min_viewers: int = MIN_VIEWERS, top: int = 15) -> str:
    return _dim_funnel_sql(dim, min_viewers) + f""",
ranked AS (
    SELECT *, CAST(rank() OVER (ORDER BY total_revenue / viewers DESC NULLS FIRST) AS INTEGER)
              AS efficiency_rank
    FROM seg
)
SELECT {dim}, viewers, total_purchases AS purchases, total_revenue,
       {sql_div('total_revenue', 'total_purchases', 2)} AS avg_price,
       {sql_div('total_revenue', 'viewers', 2)} AS revenue_per_viewer,
       {sql_div('total_revenue', 'total_purchases', 2)} AS revenue_per_purchase,
       efficiency_rank
FROM ranked ORDER BY revenue_per_viewer DESC NULLS FIRST, efficiency_rank, {dim} LIMIT {top}
"""


# SQL of the category and brand segment reports.
DROPOFF_BY_CATEGORY_SQL = dropoff_by_category_sql()
DROPOFF_BY_BRAND_SQL = dropoff_by_brand_sql()
CATEGORY_PERFORMANCE_SQL = segment_performance_sql("category_code")
BRAND_PERFORMANCE_SQL = segment_performance_sql("brand")
CATEGORY_QUADRANT_SQL = category_quadrant_sql()
CATEGORY_EFFICIENCY_SQL = segment_efficiency_sql("category_code")
BRAND_EFFICIENCY_SQL = segment_efficiency_sql("brand")

_PER_USER_SQL = """
    SELECT {dims}, user_id,
           count(*) FILTER (WHERE event_type = 'purchase') AS p,
           sum(price) FILTER (WHERE event_type = 'purchase') AS rev
    FROM {source} GROUP BY {dims}, user_id"""

# SQL of users, purchasers, purchases and revenue per UTC hour.
HOURLY_CONVERSION_SQL = CLEAN_EVENTS_SQL + f""",
per_user AS ({_PER_USER_SQL.format(dims='hour_of_day', source='cp WHERE event_time IS NOT NULL')})
SELECT hour_of_day, count(*) AS unique_users, count(*) FILTER (WHERE p > 0) AS purchasers,
       sum(p) AS total_purchases,
       {sql_pct('count(*) FILTER (WHERE p > 0)', 'count(*)')} AS purchase_rate_pct,
       sum(rev) AS total_revenue
FROM per_user GROUP BY hour_of_day
"""

# SQL of weekend against weekday conversion and revenue.
WEEKEND_VS_WEEKDAY_SQL = CLEAN_EVENTS_SQL + f""",
typed AS (SELECT *, CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type FROM cp),
per_user AS ({_PER_USER_SQL.format(dims='day_type', source='typed')})
SELECT day_type, count(*) AS unique_users, count(*) FILTER (WHERE p > 0) AS purchasers,
       {sql_pct('count(*) FILTER (WHERE p > 0)', 'count(*)')} AS purchase_rate_pct,
       sum(p) AS total_purchases, sum(rev) AS total_revenue,
       {sql_div('sum(rev)', 'sum(p)', 2)} AS avg_purchase_price
FROM per_user GROUP BY day_type
"""

# SQL of purchases, buyers and revenue per price tier (outliers kept).
REVENUE_BY_PRICE_TIER_SQL = CLEAN_EVENTS_SQL + f""",
t AS (
    SELECT price_tier, count(*) FILTER (WHERE event_type = 'purchase') AS total_purchases,
           count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS unique_buyers,
           coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS total_revenue,
           count(DISTINCT user_id) AS users
    FROM clean WHERE price > 0 GROUP BY price_tier
)
SELECT price_tier, total_purchases, unique_buyers, total_revenue,
       {sql_div('total_revenue', 'total_purchases', 2)} AS avg_purchase_price,
       {sql_pct('total_revenue', 'sum(total_revenue) OVER ()')} AS pct_of_total_revenue,
       {sql_div('total_revenue', 'users', 2)} AS revenue_per_user
FROM t
"""

# SQL of funnel counts and conversion for every category and brand pair.
CATEGORY_BRAND_CONVERSION_SQL = CLEAN_EVENTS_SQL + f""",
per_user AS (
    SELECT category_code, brand, user_id,
           count(*) FILTER (WHERE event_type = 'view') AS v,
           count(*) FILTER (WHERE event_type = 'cart') AS c,
           count(*) FILTER (WHERE event_type = 'purchase') AS p,
           sum(price) FILTER (WHERE event_type = 'purchase') AS rev
    FROM cp WHERE category_code <> '{CATEGORY_FILL}' AND brand <> '{BRAND_FILL}'
    GROUP BY category_code, brand, user_id
)
SELECT category_code, brand, count(*) FILTER (WHERE v > 0) AS viewers,
       count(*) FILTER (WHERE c > 0) AS carters, count(*) FILTER (WHERE p > 0) AS purchasers,
       coalesce(sum(rev), 0) AS revenue,
       {sql_pct('count(*) FILTER (WHERE p > 0)', 'count(*) FILTER (WHERE v > 0)')} AS overall_conversion_pct
FROM per_user GROUP BY category_code, brand
"""
