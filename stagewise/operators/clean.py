"""The clean event table that every report reads.

Steps, each a DataFrame -> DataFrame transform:

1. fill missing ``category_code`` / ``brand`` with fixed labels;
2. drop rows without ``user_session`` (they cannot be tracked);
3. remove repeated events: rows equal in the event key (nulls equal) keep
   one row, the one with the lowest price (nulls last), then lowest brand,
   category_code and category_id, so the survivor is deterministic;
4. add UTC calendar columns;
5. add the price-quality flags;
6. add the funnel-stage, price-tier, day and month labels.

Repeat removal moves the nine raw columns once, to ranges of event time, and
aggregates on the event key there. Nothing is sorted before the move, so a task
holds one range and not a whole input split. The clean rows stay in order of time: tables
written by day or week need no second move, their texts compress well, and the events
of a session lie together. Reports that read no brands or categories can aggregate by hash
where the rows are read, which merges repeats before the move.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.functions import calendar as cal
from stagewise.schema import (
    BRAND_FILL,
    CART,
    CATEGORY_FILL,
    CLEAN_COLUMNS,
    EVENT_COLUMNS,
    EVENT_KEY,
    PERIOD_END,
    PERIOD_START,
    PRICE_FENCE,
    PURCHASE,
    VIEW,
)

#: Rows that one task cleans, about 0.4 GB of memory when it also writes them by week.
ROWS_IN_RANGE = 500_000

#: Columns that the ranges of the clean rows follow. Both are parts of the event key.
BY_TIME = ("event_time", "user_session")
BY_USER = ("user_id", "user_session", "event_time")

_SURVIVOR_ORDER = ["price", "brand", "category_code", "category_id"]


def fill_missing(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "category_code": F.coalesce(F.col("category_code"), F.lit(CATEGORY_FILL)),
            "brand": F.coalesce(F.col("brand"), F.lit(BRAND_FILL)),
        }
    )


def drop_untrackable(df: DataFrame) -> DataFrame:
    return df.filter(F.col("user_session").isNotNull())


def survivor_struct() -> Column:
    """Sort key of the row kept among repeats: lowest values, nulls last."""
    parts = []
    for name in _SURVIVOR_ORDER:
        parts.append(F.col(name).isNull().alias(f"{name}_missing"))
        parts.append(F.col(name).alias(name))
    return F.struct(*parts)


def remove_repeats(df: DataFrame, ranges_of: Sequence[str] = BY_TIME) -> DataFrame:
    """Keep one row per event key, chosen by ``survivor_struct``, in ranges of event time or of users.

    The session is part of the range, so that many events of one moment, or without a
    time, are spread as well. Ranges of users end with the time, which spreads a busy session. The number of ranges follows the number of rows, so a range is
    sorted in the same memory however large the table is.
    """
    ranges = max(df.count() // ROWS_IN_RANGE + 1, df.sparkSession.sparkContext.defaultParallelism)
    return lowest_of_repeats(df.repartitionByRange(ranges, *ranges_of))


def lowest_of_repeats(df: DataFrame) -> DataFrame:
    """The aggregation of ``remove_repeats``, wherever the rows lie.

    The lowest price is the survivor's own and is aggregated by itself: a report that
    reads no category or brand then needs no struct of texts, so Spark prunes those
    columns from the scan and aggregates by hash instead of sorting.
    """
    kept = df.groupBy(*EVENT_KEY).agg(
        F.min("price").alias("price"), F.min(survivor_struct()).alias("kept")
    )
    own = {*EVENT_KEY, "price"}
    return kept.select(*[F.col(c) if c in own else F.col(f"kept.{c}").alias(c) for c in EVENT_COLUMNS])


def add_dates(df: DataFrame) -> DataFrame:
    t = cal.utc_wall_clock(F.col("event_time"), df.sparkSession)
    dow = cal.day_of_week(t)
    return df.withColumns(
        {
            "event_date": cal.event_date(t),
            "event_week": cal.week_start(t),
            "event_month": cal.month_start(t),
            "day_of_week": dow,
            "hour_of_day": cal.hour_of_day(t),
            "is_weekend": dow.isin(0, 6),
            "is_spillover": F.col("event_time") < F.lit(PERIOD_START),
        }
    )


def add_quality_flags(df: DataFrame, fence: Decimal = PRICE_FENCE) -> DataFrame:
    return df.withColumns(
        {
            "is_price_outlier": F.col("price") > F.lit(fence),
            "is_zero_price": F.col("price") == F.lit(0),
        }
    )


def price_tier(price: Column, fence: Decimal = PRICE_FENCE) -> Column:
    """Price band label; a NULL price falls through to the top band."""
    return (
        F.when(price == 0, "Free")
        .when(price <= 50, "Budget (0-50)")
        .when(price <= 200, "Mid-range (50-200)")
        .when(price <= F.lit(fence), "Premium (200-798)")
        .otherwise("High-value (798+)")
    )


def funnel_stage(event_type: Column) -> Column:
    return (
        F.when(event_type == VIEW, "Stage 2 — View")
        .when(event_type == CART, "Stage 4 — Cart")
        .when(event_type == PURCHASE, "Stage 6 — Purchase")
        .otherwise("Unknown")
    )


def month_name(month: Column) -> Column:
    """'October 2019' style label for months of the analysed period, else 'Other'."""
    inside = (month >= F.lit(PERIOD_START.date())) & (month < F.lit(PERIOD_END.date()))
    return F.when(inside, F.date_format(month, "MMMM yyyy")).otherwise("Other")


def add_labels(df: DataFrame, fence: Decimal = PRICE_FENCE) -> DataFrame:
    return df.withColumns(
        {
            "funnel_stage": funnel_stage(F.col("event_type")),
            "price_tier": price_tier(F.col("price"), fence),
            "day_name": cal.day_name(F.col("day_of_week")),
            "month_name": month_name(F.col("event_month")),
        }
    )


def derive_columns(df: DataFrame, fence: Decimal = PRICE_FENCE) -> DataFrame:
    """Calendar, flag and label columns on already de-duplicated rows."""
    out = add_labels(add_quality_flags(add_dates(df), fence), fence)
    return out.select(*CLEAN_COLUMNS)


def clean_events(
    raw: DataFrame, fence: Decimal = PRICE_FENCE, texts: bool = True, ranges_of: Sequence[str] = BY_TIME
) -> DataFrame:
    """The clean event table (22 columns) from typed raw events, in ranges of event time.

    Without ``texts`` the rows are the same but lie anywhere, which is cheaper for reports
    that read neither ``brand`` nor ``category_code``. In ranges ``BY_USER`` the events of a user
    lie together, so reports on a stored table fold them before they move anything.
    """
    tracked = drop_untrackable(fill_missing(raw.select(*EVENT_COLUMNS)))
    return derive_columns(remove_repeats(tracked, ranges_of) if texts else lowest_of_repeats(tracked), fence)


def clean_priced(clean: DataFrame, fence: Decimal = PRICE_FENCE) -> DataFrame:
    """Rows most reports read: positive price up to the fence, known user."""
    return clean.filter(
        (F.col("price") > 0) & (F.col("price") <= F.lit(fence)) & F.col("user_id").isNotNull()
    )


def write_clean_table(clean: DataFrame, path: str) -> None:
    """Replace the clean table at ``path``, partitioned by week for pruning.

    ``clean`` comes from ``clean_events`` in ranges of time, so that each task writes
    to one or two weeks and the table has few files.
    """
    clean.write.mode("overwrite").partitionBy("event_week").parquet(path)


def read_clean_table(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


# SQL of the clean table and the clean-priced rows over a relation named
# event_log: the common start of the SQL statements of the reports.
CLEAN_EVENTS_SQL = f"""
WITH filled AS (
    SELECT event_time, event_type, product_id, category_id,
           coalesce(category_code, '{CATEGORY_FILL}') AS category_code,
           coalesce(brand, '{BRAND_FILL}') AS brand,
           price, user_id, user_session
    FROM event_log
    WHERE user_session IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_time, event_type, product_id, user_id, user_session
        ORDER BY price ASC NULLS LAST, brand ASC NULLS LAST,
                 category_code ASC NULLS LAST, category_id ASC NULLS LAST
    ) AS copy_no
    FROM filled
),
kept AS (
    SELECT * EXCLUDE (copy_no), timezone('UTC', event_time) AS utc_time
    FROM numbered WHERE copy_no = 1
),
clean AS (
    SELECT event_time, event_type, product_id, category_id, category_code, brand,
           price, user_id, user_session,
           CAST(utc_time AS DATE) AS event_date,
           CAST(date_trunc('week', utc_time) AS DATE) AS event_week,
           CAST(date_trunc('month', utc_time) AS DATE) AS event_month,
           CAST(extract(dow FROM utc_time) AS INTEGER) AS day_of_week,
           CAST(extract(hour FROM utc_time) AS INTEGER) AS hour_of_day,
           extract(dow FROM utc_time) IN (0, 6) AS is_weekend,
           event_time < TIMESTAMPTZ '2019-10-01 00:00:00+00' AS is_spillover,
           price > {PRICE_FENCE} AS is_price_outlier,
           price = 0 AS is_zero_price,
           CASE event_type WHEN 'view' THEN 'Stage 2 — View'
                           WHEN 'cart' THEN 'Stage 4 — Cart'
                           WHEN 'purchase' THEN 'Stage 6 — Purchase'
                           ELSE 'Unknown' END AS funnel_stage,
           CASE WHEN price = 0 THEN 'Free'
                WHEN price <= 50 THEN 'Budget (0-50)'
                WHEN price <= 200 THEN 'Mid-range (50-200)'
                WHEN price <= {PRICE_FENCE} THEN 'Premium (200-798)'
                ELSE 'High-value (798+)' END AS price_tier,
           CASE extract(dow FROM utc_time)
                WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday'
                WHEN 3 THEN 'Wednesday' WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday'
                WHEN 6 THEN 'Saturday' END AS day_name,
           CASE CAST(date_trunc('month', utc_time) AS DATE)
                WHEN DATE '2019-10-01' THEN 'October 2019'
                WHEN DATE '2019-11-01' THEN 'November 2019'
                ELSE 'Other' END AS month_name
    FROM kept
),
cp AS (
    SELECT * FROM clean
    WHERE price > 0 AND price <= {PRICE_FENCE} AND user_id IS NOT NULL
)
"""

CLEAN_EVENT_VIEW_SQL = CLEAN_EVENTS_SQL + "SELECT * FROM clean"
