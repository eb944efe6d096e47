"""Profiles of the loaded and cleaned events: volumes by type, month, week
and day, the time span, and the date-normalisation summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.functions.numeric import div_round, pct, sql_div, sql_pct
from stagewise.operators.clean import CLEAN_EVENTS_SQL
from stagewise.schema import DATE_COLUMNS, EVENT_KEY, PERIOD_END, PERIOD_START, PURCHASE


def _months_of_period() -> list[tuple[str, dt.datetime, dt.datetime]]:
    """(label, start, end) of each calendar month of the analysed period."""
    months = []
    start = PERIOD_START
    while start < PERIOD_END:
        nxt = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        months.append((start.strftime("%B %Y"), start, min(nxt, PERIOD_END)))
        start = nxt
    return months


def rows_by_month(raw: DataFrame) -> DataFrame:
    """Rows per calendar month of the period and in total, from one scan."""
    t = F.col("event_time")
    parts = [(label, lo, hi) for label, lo, hi in _months_of_period()]
    parts.append(("Total", PERIOD_START, PERIOD_END))
    counts = raw.agg(
        *[
            F.count_if((t >= F.lit(lo)) & (t < F.lit(hi))).alias(f"m{i}")
            for i, (_, lo, hi) in enumerate(parts)
        ]
    )
    rows = [
        F.struct(F.lit(label).alias("month"), F.col(f"m{i}").alias("rows_loaded"))
        for i, (label, _, _) in enumerate(parts)
    ]
    return counts.select(F.inline(F.array(*rows)))


def event_type_profile(raw: DataFrame) -> DataFrame:
    """Volume, distinct users and products and share of rows per event type."""
    users = raw.groupBy("event_type", "user_id").agg(F.count("*").alias("events"))
    products = raw.select("event_type", "product_id").distinct()
    by_user = users.groupBy("event_type").agg(
        F.sum("events").alias("total_events"), F.count("user_id").alias("unique_users")
    )
    by_product = products.groupBy("event_type").agg(F.count("product_id").alias("unique_products"))
    grouped = by_user.join(by_product, "event_type")
    everything = Window.partitionBy()
    return grouped.select(
        "event_type",
        "total_events",
        "unique_users",
        "unique_products",
        pct("total_events", F.sum("total_events").over(everything)).alias("pct_of_total"),
    ).orderBy(F.desc("total_events"), "event_type")


def _per_unit_then_group(df: DataFrame, by: list[str]) -> DataFrame:
    """Rows, distinct users and purchase rows per group, via (group, user)."""
    per_user = df.groupBy(*by, "user_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("event_type") == PURCHASE).alias("purchases"),
    )
    return per_user.groupBy(*by).agg(
        F.sum("rows").alias("total_events"),
        F.count("user_id").alias("unique_users"),
        F.sum("purchases").alias("purchases"),
    )


def funnel_stage_summary(clean: DataFrame) -> DataFrame:
    """Volume, users, mean price and share of rows per funnel stage label."""
    per_user = clean.groupBy("funnel_stage", "user_id").agg(
        F.count("*").alias("rows"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
    )
    grouped = per_user.groupBy("funnel_stage").agg(
        F.sum("rows").alias("total_events"),
        F.count("user_id").alias("unique_users"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_n").alias("price_n"),
    )
    everything = Window.partitionBy()
    return grouped.select(
        "funnel_stage",
        "total_events",
        "unique_users",
        div_round("price_sum", "price_n", 2).alias("avg_price"),
        pct("total_events", F.sum("total_events").over(everything)).alias("pct_of_total"),
    ).orderBy("funnel_stage")


def price_tier_distribution(clean: DataFrame) -> DataFrame:
    """Volume, users, purchases and mean price per price tier."""
    per_user = clean.groupBy("price_tier", "user_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("event_type") == PURCHASE).alias("purchases"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
    )
    grouped = per_user.groupBy("price_tier").agg(
        F.sum("rows").alias("total_events"),
        F.count("user_id").alias("unique_users"),
        F.sum("purchases").alias("purchases"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_n").alias("price_n"),
    )
    return grouped.select(
        "price_tier",
        "total_events",
        "unique_users",
        "purchases",
        div_round("price_sum", "price_n", 2).alias("avg_price"),
    ).orderBy(F.asc_nulls_last("avg_price"), "price_tier")


def date_profile(clean: DataFrame) -> DataFrame:
    """Earliest and latest event, distinct UTC weeks and days."""
    days = (
        clean.filter(F.col("event_time").isNotNull())
        .groupBy("event_date", "event_week")
        .agg(F.min("event_time").alias("lo"), F.max("event_time").alias("hi"))
    )
    return days.agg(
        F.min("lo").alias("earliest_event"),
        F.max("hi").alias("latest_event"),
        F.countDistinct("event_week").alias("total_weeks"),
        F.count("event_date").alias("total_days"),
    )


def spillover_count(clean: DataFrame) -> DataFrame:
    """Rows before the start of the analysed period."""
    return clean.agg(
        F.count_if(F.col("event_time") < F.lit(PERIOD_START)).alias("sep_spillover_rows")
    )


def week_distribution(clean: DataFrame) -> DataFrame:
    """Rows, distinct users and purchases per Monday-based week."""
    timed = clean.filter(F.col("event_time").isNotNull())
    return _per_unit_then_group(timed, ["event_week"]).select(
        "event_week", "total_events", "unique_users", "purchases"
    ).orderBy("event_week")


# Columns shown by the two samples of derived columns.
DATE_SAMPLE_COLUMNS = [
    "event_time", "event_date", "event_week", "event_month", "day_of_week", "hour_of_day",
    "is_weekend", "is_spillover",
]
LABEL_SAMPLE_COLUMNS = [
    "event_type", "funnel_stage", "price", "price_tier", "day_of_week", "day_name", "event_week",
    "month_name",
]


def _event_order():
    """A total order of clean events: the event key, missing values first."""
    return [F.col(c).asc_nulls_first() for c in EVENT_KEY]


def derived_date_sample(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest events with their derived date columns.

    A top-``n`` by the event key: each task keeps its own ``n`` best rows
    and only those are merged. The earliest rows include the events before
    the period, so the spill-over flag shows both values.
    """
    return clean.orderBy(*_event_order()).select(*DATE_SAMPLE_COLUMNS).limit(n)


def derived_label_sample(clean: DataFrame) -> DataFrame:
    """The earliest event of every (funnel stage, price tier) pair, showing
    each stage and tier label with the day and month labels beside it.

    One aggregation keeps the minimum of (event key, shown columns) per
    pair, folded per task before the shuffle, so a pair holding most of
    the rows costs no more than a small one.
    """
    # Struct comparison orders missing fields first, like _event_order.
    key = [F.col(c) for c in EVENT_KEY]
    payload = [F.col(c) for c in LABEL_SAMPLE_COLUMNS if c not in ("funnel_stage", "price_tier")]
    first = clean.groupBy("funnel_stage", "price_tier").agg(
        F.min(F.struct(*key, F.struct(*payload).alias("shown"))).alias("first")
    )
    shown = {c: F.col(f"first.shown.{c}") for c in LABEL_SAMPLE_COLUMNS}
    shown["funnel_stage"] = F.col("funnel_stage")
    shown["price_tier"] = F.col("price_tier")
    return first.select(*[shown[c].alias(c) for c in LABEL_SAMPLE_COLUMNS]).orderBy(
        "funnel_stage", "price_tier"
    )


def boundary_day_check(
    clean: DataFrame, lo: dt.date = dt.date(2019, 11, 2), hi: dt.date = dt.date(2019, 11, 4)
) -> DataFrame:
    """Per-day rows and first/last instants for days in [lo, hi]."""
    window = clean.filter(F.col("event_date").between(F.lit(lo), F.lit(hi)))
    return (
        window.groupBy("event_date")
        .agg(
            F.count("*").alias("total_events"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
        .orderBy("event_date")
    )


def date_summary(clean: DataFrame) -> DataFrame:
    """The date-normalisation step as three labelled rows."""
    counts = clean.agg(F.count("event_time").alias("timed"))
    rows = [
        F.struct(
            F.lit("Derived columns added").alias("action"),
            F.lit(len(DATE_COLUMNS)).cast(T.LongType()).alias("columns_added"),
            F.lit(", ".join(DATE_COLUMNS)).alias("detail"),
        ),
        F.struct(
            F.lit("Timestamps normalised").alias("action"),
            F.col("timed").cast(T.LongType()).alias("columns_added"),
            F.lit("All converted to UTC").alias("detail"),
        ),
        F.struct(
            F.lit("Sep spillover flagged").alias("action"),
            F.lit(None).cast(T.LongType()).alias("columns_added"),
            F.lit("Kept but marked for optional exclusion").alias("detail"),
        ),
    ]
    return counts.select(F.inline(F.array(*rows)))


def weekly_funnel_summary(clean: DataFrame) -> DataFrame:
    """Views, carts, purchases and users per (week, month label)."""
    timed = clean.filter(F.col("event_time").isNotNull())
    per_user = timed.groupBy("event_week", "month_name", "user_id").agg(
        F.count_if(F.col("event_type") == "view").alias("views"),
        F.count_if(F.col("event_type") == "cart").alias("carts"),
        F.count_if(F.col("event_type") == PURCHASE).alias("purchases"),
    )
    return (
        per_user.groupBy("event_week", "month_name")
        .agg(
            F.sum("views").alias("views"),
            F.sum("carts").alias("carts"),
            F.sum("purchases").alias("purchases"),
            F.count("user_id").alias("unique_users"),
        )
        .orderBy("event_week", "month_name")
    )


# Input tables a load is checked against.
LOADED_TABLES = ["event_log", "shoppers", "visits", "channel_spend"]


def table_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name, all its rows, and the number of tables."""
    parts = [
        df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in frames.items()
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.withColumn("total_tables", F.count("*").over(Window.partitionBy()))


# SQL of events per month of the analysed period and in total.
ROWS_BY_MONTH_SQL = """
SELECT 'October 2019' AS month, count(*) FILTER (WHERE event_time >= TIMESTAMPTZ '2019-10-01 00:00:00+00'
       AND event_time < TIMESTAMPTZ '2019-11-01 00:00:00+00') AS rows_loaded FROM event_log
UNION ALL
SELECT 'November 2019', count(*) FILTER (WHERE event_time >= TIMESTAMPTZ '2019-11-01 00:00:00+00'
       AND event_time < TIMESTAMPTZ '2019-12-01 00:00:00+00') FROM event_log
UNION ALL
SELECT 'Total', count(*) FILTER (WHERE event_time >= TIMESTAMPTZ '2019-10-01 00:00:00+00'
       AND event_time < TIMESTAMPTZ '2019-12-01 00:00:00+00') FROM event_log
"""

# SQL of volume, users, products and share per raw event type.
EVENT_TYPE_PROFILE_SQL = f"""
SELECT event_type, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT product_id) AS unique_products,
       {sql_pct('count(*)', 'sum(count(*)) OVER ()')} AS pct_of_total
FROM event_log GROUP BY event_type
"""

# SQL of the row count of each loaded table.
LOADED_TABLE_COUNTS_SQL = """
SELECT table_name, rows, count(*) OVER () AS total_tables FROM (
    SELECT 'event_log' AS table_name, count(*) AS rows FROM event_log
    UNION ALL SELECT 'shoppers', count(*) FROM shoppers
    UNION ALL SELECT 'visits', count(*) FROM visits
    UNION ALL SELECT 'channel_spend', count(*) FROM channel_spend)
"""

# SQL of volume, users, mean price and share per funnel-stage label.
FUNNEL_STAGE_SUMMARY_SQL = CLEAN_EVENTS_SQL + f"""
SELECT funnel_stage, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       {sql_div('sum(price)', 'count(price)', 2)} AS avg_price,
       {sql_pct('count(*)', 'sum(count(*)) OVER ()')} AS pct_of_total
FROM clean GROUP BY funnel_stage
"""

# SQL of volume, users, purchases and mean price per price tier.
PRICE_TIER_DISTRIBUTION_SQL = CLEAN_EVENTS_SQL + f"""
SELECT price_tier, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       {sql_div('sum(price)', 'count(price)', 2)} AS avg_price
FROM clean GROUP BY price_tier
"""

# SQL of the time span of the clean events.
DATE_PROFILE_SQL = CLEAN_EVENTS_SQL + """
SELECT min(event_time) AS earliest_event, max(event_time) AS latest_event,
       count(DISTINCT event_week) AS total_weeks, count(DISTINCT event_date) AS total_days
FROM clean
"""

# SQL of the events before the analysed period.
SPILLOVER_COUNT_SQL = CLEAN_EVENTS_SQL + """
SELECT count(*) FILTER (WHERE event_time < TIMESTAMPTZ '2019-10-01 00:00:00+00') AS sep_spillover_rows
FROM clean
"""

# SQL of rows, users and purchases per week.
WEEK_DISTRIBUTION_SQL = CLEAN_EVENTS_SQL + """
SELECT event_week, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM clean WHERE event_time IS NOT NULL GROUP BY event_week
"""

# SQL of the per-day volumes around the clock-change weekend.
BOUNDARY_DAY_CHECK_SQL = CLEAN_EVENTS_SQL + """
SELECT event_date, count(*) AS total_events, min(event_time) AS first_event, max(event_time) AS last_event
FROM clean WHERE event_date BETWEEN DATE '2019-11-02' AND DATE '2019-11-04' GROUP BY event_date
"""

# SQL of the date-normalisation summary.
DATE_SUMMARY_SQL = CLEAN_EVENTS_SQL + """
SELECT 'Derived columns added' AS action, 7 AS columns_added,
       'event_date, event_week, event_month, day_of_week, hour_of_day, is_weekend, is_spillover' AS detail
UNION ALL
SELECT 'Timestamps normalised', count(event_time), 'All converted to UTC' FROM clean
UNION ALL
SELECT 'Sep spillover flagged', NULL, 'Kept but marked for optional exclusion'
"""

# SQL of views, carts, purchases and users per (week, month label).
WEEKLY_FUNNEL_SUMMARY_SQL = CLEAN_EVENTS_SQL + """
SELECT event_week, month_name,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT user_id) AS unique_users
FROM clean WHERE event_time IS NOT NULL GROUP BY event_week, month_name
"""

DERIVED_DATE_SAMPLE_SQL = CLEAN_EVENTS_SQL + f"""
SELECT {", ".join(DATE_SAMPLE_COLUMNS)} FROM clean
ORDER BY {", ".join(f"{c} ASC NULLS FIRST" for c in EVENT_KEY)}
LIMIT 10
"""

DERIVED_LABEL_SAMPLE_SQL = CLEAN_EVENTS_SQL + f""",
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY funnel_stage, price_tier
        ORDER BY {", ".join(f"{c} ASC NULLS FIRST" for c in EVENT_KEY)}
    ) AS k
    FROM clean
)
SELECT {", ".join(LABEL_SAMPLE_COLUMNS)} FROM ranked WHERE k = 1
ORDER BY funnel_stage, price_tier
"""
