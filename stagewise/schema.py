"""Fixed schemas of the input and clean tables, and shared constants."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

# Typed raw event: one row per click-stream event.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# The same nine columns as delivered in the text files, plus line provenance.
EVENT_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
    + [T.StructField(name, T.StringType()) for name in EVENT_COLUMNS]
)

SHOPPERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("signup_date", T.StringType()),
        T.StructField("loyalty_tier", T.StringType()),
    ]
)

VISITS_SCHEMA = T.StructType(
    [
        T.StructField("user_session", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("traffic_source", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("session_duration_sec", T.IntegerType()),
        T.StructField("referrer_url", T.StringType()),
    ]
)

CHANNEL_SPEND_SCHEMA = T.StructType(
    [
        T.StructField("week_start", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("spend_usd", T.DecimalType(10, 2)),
        T.StructField("impressions", T.IntegerType()),
        T.StructField("clicks", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "event_log": EVENT_SCHEMA,
    "event_text": EVENT_TEXT_SCHEMA,
    "shoppers": SHOPPERS_SCHEMA,
    "visits": VISITS_SCHEMA,
    "channel_spend": CHANNEL_SPEND_SCHEMA,
}

# Identity of one event: rows equal in these columns (nulls equal) are repeats.
EVENT_KEY = ["event_time", "event_type", "product_id", "user_id", "user_session"]

# Columns added by the clean step, in table order.
DATE_COLUMNS = [
    "event_date",
    "event_week",
    "event_month",
    "day_of_week",
    "hour_of_day",
    "is_weekend",
    "is_spillover",
]
FLAG_COLUMNS = ["is_price_outlier", "is_zero_price"]
LABEL_COLUMNS = ["funnel_stage", "price_tier", "day_name", "month_name"]
CLEAN_COLUMNS = EVENT_COLUMNS + DATE_COLUMNS + FLAG_COLUMNS + LABEL_COLUMNS

# Fill values for missing text columns.
CATEGORY_FILL = "uncategorised"
BRAND_FILL = "unknown_brand"

# Upper price fence of the interquartile rule on the full two-month data;
# prices above it are flagged as outliers and form the top price tier.
PRICE_FENCE = Decimal("797.83")

# The analysed period: October and November 2019, UTC, half open.
PERIOD_START = dt.datetime(2019, 10, 1, tzinfo=dt.timezone.utc)
PERIOD_END = dt.datetime(2019, 12, 1, tzinfo=dt.timezone.utc)

# Event types of the three funnel actions.
VIEW, CART, PURCHASE = "view", "cart", "purchase"
