"""Week-over-week reports.

The clean-priced rows are reduced to one row per week (two-level
aggregation through (week, user)); the previous/next week, rolling and
running windows then run over that table, whose size is the number of
weeks. "Previous" and "next" are the nearest weeks present in the data;
missing weeks are not filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewise.functions.numeric import div_round, money, pct, sql_div, sql_pct
from stagewise.operators.clean import CLEAN_EVENTS_SQL
from stagewise.operators.activity import segment_funnel
from stagewise.schema import PURCHASE

# Categories followed in the weekly category report, as exact category_code text.
TRACKED_CATEGORIES = [
    "electronics.smartphone",
    "electronics.video.tv",
    "computers.notebook",
    "electronics.clocks",
    "electronics.audio.headphone",
]


def _by_week():
    """Window over the per-week table in week order."""
    return Window.orderBy("event_week")


def weekly_base(cp: DataFrame) -> DataFrame:
    """Per week: users, viewers, carters, purchasers, purchase rows, revenue (0 if none)."""
    timed = cp.filter(F.col("event_time").isNotNull())
    seg = segment_funnel(timed, "user_id", ["event_week"])
    return seg.select(
        "event_week",
        F.col("units").alias("unique_users"),
        "viewers",
        "carters",
        "purchasers",
        "total_purchases",
        money(F.coalesce(F.col("total_revenue"), F.lit(0))).alias("total_revenue"),
    )


def wow_core_metrics(cp: DataFrame) -> DataFrame:
    """Weekly metrics with changes against the previous week and the next week's values."""
    return core_changes(weekly_base(cp))


def core_changes(w: DataFrame) -> DataFrame:
    """The window layer of ``wow_core_metrics`` over a per-week base table."""
    prev_p = F.lag("purchasers").over(_by_week())
    prev_r = F.lag("total_revenue").over(_by_week())
    out = w.select(
        "*",
        prev_p.alias("prev_week_purchasers"),
        prev_r.alias("prev_week_revenue"),
        F.lead("purchasers").over(_by_week()).alias("next_week_purchasers"),
        F.lead("total_revenue").over(_by_week()).alias("next_week_revenue"),
    )
    return out.select(
        "event_week",
        "unique_users",
        "viewers",
        "carters",
        "purchasers",
        "total_purchases",
        "total_revenue",
        div_round("total_revenue", "total_purchases", 2).alias("avg_purchase_price"),
        "prev_week_purchasers",
        (F.col("purchasers") - F.col("prev_week_purchasers")).alias("purchaser_change"),
        pct(F.col("purchasers") - F.col("prev_week_purchasers"), "prev_week_purchasers").alias(
            "purchaser_wow_pct"
        ),
        "prev_week_revenue",
        money(F.col("total_revenue") - F.col("prev_week_revenue")).alias("revenue_change"),
        pct(F.col("total_revenue") - F.col("prev_week_revenue"), "prev_week_revenue").alias(
            "revenue_wow_pct"
        ),
        "next_week_purchasers",
        "next_week_revenue",
    ).orderBy("event_week")


def wow_rolling_averages(cp: DataFrame, weeks: int = 3) -> DataFrame:
    """Rolling means over this and the previous ``weeks - 1`` present weeks."""
    return rolling_means(weekly_base(cp), weeks)


def rolling_means(base: DataFrame, weeks: int = 3) -> DataFrame:
    """The window layer of ``wow_rolling_averages`` over a per-week base table."""
    w = base.withColumn("rate", pct("purchasers", "carters"))
    frame = _by_week().rowsBetween(-(weeks - 1), Window.currentRow)
    rolled = w.select(
        "event_week",
        "total_purchases",
        "total_revenue",
        F.sum("total_purchases").over(frame).alias("p_sum"),
        F.count("total_purchases").over(frame).alias("p_n"),
        F.sum("total_revenue").over(frame).alias("r_sum"),
        F.count("total_revenue").over(frame).alias("r_n"),
        F.sum("rate").over(frame).alias("c_sum"),
        F.count("rate").over(frame).alias("c_n"),
    )
    return rolled.select(
        "event_week",
        "total_purchases",
        "total_revenue",
        div_round("p_sum", "p_n", 0).alias(f"rolling_{weeks}w_purchases"),
        div_round("r_sum", "r_n", 2).alias(f"rolling_{weeks}w_revenue"),
        div_round("c_sum", "c_n", 2).alias(f"rolling_{weeks}w_conv_pct"),
    ).orderBy("event_week")


def wow_by_category(cp: DataFrame, categories: Sequence[str] = TRACKED_CATEGORIES) -> DataFrame:
    """Weekly purchases and revenue of chosen categories against each one's previous week."""
    rows = cp.filter(F.col("event_time").isNotNull() & F.col("category_code").isin(*categories))
    seg = segment_funnel(rows, "user_id", ["event_week", "category_code"])
    per_cat = Window.partitionBy("category_code").orderBy("event_week")
    out = seg.select(
        "event_week",
        "category_code",
        F.col("total_purchases").alias("purchases"),
        money(F.coalesce(F.col("total_revenue"), F.lit(0))).alias("revenue"),
    ).withColumn("prev_week_purchases", F.lag("purchases").over(per_cat))
    return out.select(
        "*",
        pct(F.col("purchases") - F.col("prev_week_purchases"), "prev_week_purchases").alias(
            "wow_pct_change"
        ),
    ).orderBy("event_week", "category_code")


def cumulative_revenue(cp: DataFrame) -> DataFrame:
    """Weekly revenue, running total and share of all revenue."""
    return running_revenue(weekly_base(cp))


def running_revenue(w: DataFrame) -> DataFrame:
    """The window layer of ``cumulative_revenue`` over a per-week base table."""
    running = _by_week().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return w.select(
        "event_week",
        F.col("total_revenue").alias("weekly_revenue"),
        money(F.sum("total_revenue").over(running)).alias("cumulative_revenue"),
        pct("total_revenue", F.sum("total_revenue").over(Window.partitionBy())).alias(
            "pct_of_total_revenue"
        ),
    ).orderBy("event_week")


def wow_cart_abandonment(cp: DataFrame) -> DataFrame:
    """Weekly carters minus purchasers and its rate against the previous week."""
    return abandonment_changes(weekly_base(cp))


def abandonment_changes(base: DataFrame) -> DataFrame:
    """The window layer of ``wow_cart_abandonment`` over a per-week base table."""
    w = base.select(
        "event_week",
        "carters",
        "purchasers",
        (F.col("carters") - F.col("purchasers")).alias("abandoned_users"),
    )
    w = w.withColumn("abandon_rate_pct", pct("abandoned_users", "carters"))
    w = w.withColumn("prev_week_abandon_pct", F.lag("abandon_rate_pct").over(_by_week()))
    return w.withColumn(
        "abandon_rate_change",
        (F.col("abandon_rate_pct") - F.col("prev_week_abandon_pct")).cast("decimal(18,2)"),
    ).orderBy("event_week")


def weekly_dropoff_trend(cp: DataFrame) -> DataFrame:
    """Weekly funnel with the change of cart-to-purchase rate against the previous week."""
    return conversion_changes(weekly_base(cp))


def conversion_changes(base: DataFrame) -> DataFrame:
    """The window layer of ``weekly_dropoff_trend`` over a per-week base table."""
    w = base.select(
        "event_week",
        "viewers",
        "carters",
        "purchasers",
        pct("carters", "viewers").alias("view_to_cart_pct"),
        pct("purchasers", "carters").alias("cart_to_purchase_pct"),
        (F.col("viewers") - F.col("purchasers")).alias("total_dropoff"),
    )
    w = w.withColumn("prev_week_conv_pct", F.lag("cart_to_purchase_pct").over(_by_week()))
    return w.withColumn(
        "wow_conv_change",
        (F.col("cart_to_purchase_pct") - F.col("prev_week_conv_pct")).cast("decimal(18,2)"),
    ).orderBy("event_week")


def weekly_new_vs_returning(cp: DataFrame) -> DataFrame:
    """Per week: users first seen that week (new) against users seen in an
    earlier week (returning), with each group's purchasers and purchase rate.

    The rows are first reduced to one row per (user, week) with partial
    aggregation, so a very active user is folded before the shuffle. The
    first week of a user is then a window over that user's weeks only,
    at most one row per week of the data, never over the user's events.
    """
    timed = cp.filter(F.col("event_time").isNotNull())
    per_user_week = timed.groupBy("user_id", "event_week").agg(
        (F.count_if(F.col("event_type") == PURCHASE) > 0).alias("bought")
    )
    first_week = F.min("event_week").over(Window.partitionBy("user_id"))
    marked = per_user_week.withColumn("is_new", F.col("event_week") == first_week)
    per_week = marked.groupBy("event_week").agg(
        F.count_if(F.col("is_new")).alias("new_users"),
        F.count_if(~F.col("is_new")).alias("returning_users"),
        F.count_if(F.col("is_new") & F.col("bought")).alias("new_purchasers"),
        F.count_if(~F.col("is_new") & F.col("bought")).alias("returning_purchasers"),
    )
    return per_week.select(
        "event_week",
        "new_users",
        "returning_users",
        pct("returning_users", F.col("new_users") + F.col("returning_users")).alias(
            "returning_share_pct"
        ),
        "new_purchasers",
        "returning_purchasers",
        pct("new_purchasers", "new_users").alias("new_purchase_rate_pct"),
        pct("returning_purchasers", "returning_users").alias("returning_purchase_rate_pct"),
    ).orderBy("event_week")


_WEEKLY_SQL = CLEAN_EVENTS_SQL + """,
per_user AS (
    SELECT event_week, user_id,
           count(*) FILTER (WHERE event_type = 'view') AS v,
           count(*) FILTER (WHERE event_type = 'cart') AS c,
           count(*) FILTER (WHERE event_type = 'purchase') AS p,
           sum(price) FILTER (WHERE event_type = 'purchase') AS rev
    FROM cp WHERE event_time IS NOT NULL GROUP BY event_week, user_id
),
weekly AS (
    SELECT event_week, count(*) AS unique_users,
           count(*) FILTER (WHERE v > 0) AS viewers,
           count(*) FILTER (WHERE c > 0) AS carters,
           count(*) FILTER (WHERE p > 0) AS purchasers,
           sum(p) AS total_purchases, coalesce(sum(rev), 0) AS total_revenue
    FROM per_user GROUP BY event_week
)"""

# SQL of the weekly metrics with previous- and next-week values.
WOW_CORE_METRICS_SQL = _WEEKLY_SQL + f""",
w AS (
    SELECT *, lag(purchasers) OVER (ORDER BY event_week) AS prev_week_purchasers,
              lag(total_revenue) OVER (ORDER BY event_week) AS prev_week_revenue,
              lead(purchasers) OVER (ORDER BY event_week) AS next_week_purchasers,
              lead(total_revenue) OVER (ORDER BY event_week) AS next_week_revenue
    FROM weekly
)
SELECT event_week, unique_users, viewers, carters, purchasers, total_purchases, total_revenue,
       {sql_div('total_revenue', 'total_purchases', 2)} AS avg_purchase_price,
       prev_week_purchasers, purchasers - prev_week_purchasers AS purchaser_change,
       {sql_pct('purchasers - prev_week_purchasers', 'prev_week_purchasers')} AS purchaser_wow_pct,
       prev_week_revenue, total_revenue - prev_week_revenue AS revenue_change,
       {sql_pct('total_revenue - prev_week_revenue', 'prev_week_revenue')} AS revenue_wow_pct,
       next_week_purchasers, next_week_revenue
FROM w ORDER BY event_week
"""

# SQL of the three-week rolling means.
WOW_ROLLING_AVERAGES_SQL = _WEEKLY_SQL + f""",
r AS (SELECT *, {sql_pct('purchasers', 'carters')} AS rate FROM weekly),
w AS (
    SELECT event_week, total_purchases, total_revenue,
           sum(total_purchases) OVER f AS ps, count(total_purchases) OVER f AS pn,
           sum(total_revenue) OVER f AS rs, count(total_revenue) OVER f AS rn,
           sum(rate) OVER f AS cs, count(rate) OVER f AS cn
    FROM r WINDOW f AS (ORDER BY event_week ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT event_week, total_purchases, total_revenue,
       {sql_div('ps', 'pn', 0)} AS rolling_3w_purchases,
       {sql_div('rs', 'rn', 2)} AS rolling_3w_revenue,
       {sql_div('cs', 'cn', 2)} AS rolling_3w_conv_pct
FROM w ORDER BY event_week
"""

_TRACKED_SQL = ", ".join(f"'{c}'" for c in TRACKED_CATEGORIES)

# SQL of weekly purchases and revenue of the tracked categories.
WOW_BY_CATEGORY_SQL = CLEAN_EVENTS_SQL + f""",
t AS (
    SELECT event_week, category_code,
           count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
           coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS revenue
    FROM cp WHERE event_time IS NOT NULL AND category_code IN ({_TRACKED_SQL})
    GROUP BY event_week, category_code
),
w AS (SELECT *, lag(purchases) OVER (PARTITION BY category_code ORDER BY event_week) AS prev_week_purchases FROM t)
SELECT event_week, category_code, purchases, revenue, prev_week_purchases,
       {sql_pct('purchases - prev_week_purchases', 'prev_week_purchases')} AS wow_pct_change
FROM w ORDER BY event_week, category_code
"""

# SQL of weekly revenue, its running total and weekly share.
CUMULATIVE_REVENUE_SQL = _WEEKLY_SQL + f"""
SELECT event_week, total_revenue AS weekly_revenue,
       sum(total_revenue) OVER (ORDER BY event_week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cumulative_revenue,
       {sql_pct('total_revenue', 'sum(total_revenue) OVER ()')} AS pct_of_total_revenue
FROM weekly ORDER BY event_week
"""

# SQL of weekly cart abandonment and its change.
WOW_CART_ABANDONMENT_SQL = _WEEKLY_SQL + f""",
a AS (
    SELECT event_week, carters, purchasers, carters - purchasers AS abandoned_users,
           {sql_pct('carters - purchasers', 'carters')} AS abandon_rate_pct
    FROM weekly
),
w AS (SELECT *, lag(abandon_rate_pct) OVER (ORDER BY event_week) AS prev_week_abandon_pct FROM a)
SELECT *, abandon_rate_pct - prev_week_abandon_pct AS abandon_rate_change FROM w ORDER BY event_week
"""

# SQL of the weekly funnel and its cart-to-purchase change.
WEEKLY_DROPOFF_TREND_SQL = _WEEKLY_SQL + f""",
a AS (
    SELECT event_week, viewers, carters, purchasers,
           {sql_pct('carters', 'viewers')} AS view_to_cart_pct,
           {sql_pct('purchasers', 'carters')} AS cart_to_purchase_pct,
           viewers - purchasers AS total_dropoff
    FROM weekly
),
w AS (SELECT *, lag(cart_to_purchase_pct) OVER (ORDER BY event_week) AS prev_week_conv_pct FROM a)
SELECT *, cart_to_purchase_pct - prev_week_conv_pct AS wow_conv_change FROM w ORDER BY event_week
"""

# SQL of new and returning users per week over a relation named event_log.
WEEKLY_NEW_VS_RETURNING_SQL = CLEAN_EVENTS_SQL + f""",
per_user_week AS (
    SELECT user_id, event_week, bool_or(event_type = '{PURCHASE}') AS bought
    FROM cp WHERE event_time IS NOT NULL GROUP BY user_id, event_week
),
marked AS (
    SELECT *, event_week = min(event_week) OVER (PARTITION BY user_id) AS is_new
    FROM per_user_week
),
per_week AS (
    SELECT event_week,
           count(*) FILTER (WHERE is_new) AS new_users,
           count(*) FILTER (WHERE NOT is_new) AS returning_users,
           count(*) FILTER (WHERE is_new AND bought) AS new_purchasers,
           count(*) FILTER (WHERE NOT is_new AND bought) AS returning_purchasers
    FROM marked GROUP BY event_week
)
SELECT event_week, new_users, returning_users,
       {sql_pct("returning_users", "new_users + returning_users")} AS returning_share_pct,
       new_purchasers, returning_purchasers,
       {sql_pct("new_purchasers", "new_users")} AS new_purchase_rate_pct,
       {sql_pct("returning_purchasers", "returning_users")} AS returning_purchase_rate_pct
FROM per_week ORDER BY event_week
"""
