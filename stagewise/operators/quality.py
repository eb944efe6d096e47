"""Data-quality audits: missing values and repeated events.

A repeated event is a group of two or more rows equal in the event key
(nulls equal) among rows that have a session (rows without one are dropped
before repeat removal). All audits are aggregations: group sizes come from
one partial-aggregated ``groupBy(key)``; no window sorts the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.functions.numeric import div_round, pct, sql_div, sql_pct
from stagewise.operators.clean import CLEAN_EVENTS_SQL
from stagewise.schema import (
    BRAND_FILL,
    CATEGORY_FILL,
    EVENT_COLUMNS,
    EVENT_KEY,
    PRICE_FENCE,
)


def null_audit(df: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """One row: total_rows and null_<column> for each column."""
    return df.agg(
        F.count("*").alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns],
    )


def nulls_by_event_type(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """How rows missing ``column`` split over event types, with shares."""
    grouped = (
        df.filter(F.col(column).isNull())
        .groupBy("event_type")
        .agg(F.count("*").alias(count_name))
    )
    everything = Window.partitionBy()
    return grouped.select(
        "event_type",
        count_name,
        pct(count_name, F.sum(count_name).over(everything)).alias("pct_of_nulls"),
    ).orderBy(F.desc(count_name), "event_type")


def null_handling_summary(raw: DataFrame) -> DataFrame:
    """Rows touched by each null-handling action."""
    counts = raw.agg(
        F.count_if(F.col("category_code").isNull()).alias("cat"),
        F.count_if(F.col("brand").isNull()).alias("brand"),
        F.count_if(F.col("user_session").isNull()).alias("session"),
    )
    rows = [
        ("category_code filled", "cat", CATEGORY_FILL),
        ("brand filled", "brand", BRAND_FILL),
        ("user_session dropped", "session", "NULL — untrackable"),
    ]
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("action"),
                        F.col(c).alias("rows_affected"),
                        F.lit(v).alias("fill_value"),
                    )
                    for a, c, v in rows
                ]
            )
        )
    )


def repeat_groups(raw: DataFrame) -> DataFrame:
    """Rows with a session grouped by the event key, with their count ``n``."""
    return (
        raw.filter(F.col("user_session").isNotNull())
        .groupBy(*EVENT_KEY)
        .agg(F.count("*").alias("n"))
    )


def duplicate_audit(raw: DataFrame) -> DataFrame:
    """Repeated-event groups per event type."""
    dupes = repeat_groups(raw).filter(F.col("n") > 1)
    per_type = dupes.groupBy("event_type").agg(
        F.count("*").alias("duplicate_groups"),
        F.sum("n").alias("total_duplicate_rows"),
        F.max("n").alias("worst_case"),
    )
    return per_type.select(
        "event_type",
        "duplicate_groups",
        "total_duplicate_rows",
        (F.col("total_duplicate_rows") - F.col("duplicate_groups")).alias("rows_to_remove"),
        "worst_case",
        div_round("total_duplicate_rows", "duplicate_groups", 2).alias("avg_occurrences"),
    ).orderBy(F.desc("rows_to_remove"), "event_type")


def duplicate_preview(raw: DataFrame, rows: int = 20) -> DataFrame:
    """Up to ``rows`` surplus copies (copy number 2 and up) of repeated events.

    Copy numbers are generated from each group's size, so no window has to
    sort the raw rows; the limit is the purpose of this report. A group
    generates at most ``rows`` copy numbers, all a preview can show, so a
    group repeated billions of times costs no more than a small one.
    """
    dupes = repeat_groups(raw).filter(F.col("n") > 1)
    last = F.least(F.col("n"), F.lit(rows + 1)).cast("int")
    surplus = dupes.select(*EVENT_KEY, F.explode(F.sequence(F.lit(2), last)).alias("row_num"))
    return surplus.select(*EVENT_KEY, F.col("row_num").cast(T.IntegerType())).limit(rows)


def dedup_row_delta(raw: DataFrame) -> DataFrame:
    """Rows left after repeat removal and rows removed."""
    groups = repeat_groups(raw)
    totals = groups.agg(F.count("*").alias("after"), F.sum("n").alias("before"))
    return totals.select(
        F.col("after").alias("total_rows_after"),
        (F.coalesce(F.col("before"), F.lit(0)) - F.col("after")).alias("rows_removed"),
    )


def residual_duplicates(clean: DataFrame, rows: int = 10) -> DataFrame:
    """Repeated events left in a cleaned table (empty when cleaning worked).

    Hardly any row has a repeat, so rows are moved before they are counted: counting
    where they are read would hold a whole input split and merge nothing.
    """
    keys = clean.select(*EVENT_KEY).repartition(*EVENT_KEY)
    left = keys.groupBy(*EVENT_KEY).agg(F.count("*").alias("occurrences"))
    return left.filter(F.col("occurrences") > 1).limit(rows)


def dedup_summary(raw: DataFrame) -> DataFrame:
    """Rows removed as repeats for cart, view and purchase events."""
    per_type = repeat_groups(raw).groupBy("event_type").agg(
        (F.sum("n") - F.count("*")).alias("removed")
    )
    labels = [
        ("cart", "cart duplicates removed", "Event flooding — frontend bug"),
        ("view", "view duplicates removed", "Page refreshes same session"),
        ("purchase", "purchase duplicates removed", "Payment page refreshes"),
    ]
    wide = per_type.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("event_type") == t, F.col("removed"))), F.lit(0))
            .cast("bigint")
            .alias(t)
            for t, _, _ in labels
        ]
    )
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("action"),
                        F.col(t).alias("rows_removed"),
                        F.lit(cause).alias("root_cause"),
                    )
                    for t, a, cause in labels
                ]
            )
        )
    )


def _state_measures(df: DataFrame, with_flags: bool) -> DataFrame:
    groups = repeat_groups(df).agg(F.count("*").alias("groups"))
    if with_flags:
        flagged = F.col("is_price_outlier") | F.col("is_zero_price")
    else:
        flagged = (F.col("price") > F.lit(PRICE_FENCE)) | (F.col("price") == 0)
    rows = df.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("category_code").isNull()).alias("null_category"),
        F.count_if(F.col("brand").isNull()).alias("null_brand"),
        F.count_if(F.col("user_session").isNotNull()).alias("with_session"),
        F.count_if(flagged).alias("outliers_flagged"),
    )
    return rows.crossJoin(groups).select(
        "total_rows",
        "null_category",
        "null_brand",
        (F.col("with_session") - F.col("groups")).alias("duplicates"),
        "outliers_flagged",
    )


def preprocessing_impact(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Row count, missing values, repeats and flagged prices before and after cleaning."""
    before = _state_measures(raw.select(*EVENT_COLUMNS), False).select(
        F.lit("Before cleaning").alias("state"), "*"
    )
    after = _state_measures(clean, True).select(F.lit("After cleaning").alias("state"), "*")
    return before.unionByName(after)


def _null_audit_sql(source: str) -> str:
    nulls = ",\n       ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS null_{c}" for c in EVENT_COLUMNS)
    return f"SELECT count(*) AS total_rows,\n       {nulls}\nFROM {source}"


# SQL of the missing-value audits before and after cleaning.
NULL_AUDIT_RAW_SQL = _null_audit_sql("event_log")
NULL_AUDIT_CLEAN_SQL = CLEAN_EVENTS_SQL + _null_audit_sql("clean")


def _nulls_by_type_sql(column: str, name: str) -> str:
    return f"""
SELECT event_type, count(*) AS {name},
       {sql_pct('count(*)', 'sum(count(*)) OVER ()')} AS pct_of_nulls
FROM event_log WHERE {column} IS NULL GROUP BY event_type
"""


# SQL of how missing category and brand values split over event types.
NULL_CATEGORY_BY_EVENT_TYPE_SQL = _nulls_by_type_sql("category_code", "null_category_rows")
NULL_BRAND_BY_EVENT_TYPE_SQL = _nulls_by_type_sql("brand", "null_brand_rows")

# SQL of the rows each null-handling action touches.
NULL_HANDLING_SUMMARY_SQL = f"""
SELECT 'category_code filled' AS action, count(*) FILTER (WHERE category_code IS NULL) AS rows_affected,
       '{CATEGORY_FILL}' AS fill_value FROM event_log
UNION ALL
SELECT 'brand filled', count(*) FILTER (WHERE brand IS NULL), '{BRAND_FILL}' FROM event_log
UNION ALL
SELECT 'user_session dropped', count(*) FILTER (WHERE user_session IS NULL), 'NULL — untrackable' FROM event_log
"""

_GROUPS_SQL = """
WITH groups AS (
    SELECT event_type, count(*) AS n
    FROM event_log WHERE user_session IS NOT NULL
    GROUP BY event_time, event_type, product_id, user_id, user_session
)
"""

# SQL of repeated-event groups per event type.
DUPLICATE_AUDIT_SQL = _GROUPS_SQL + f"""
SELECT event_type, count(*) AS duplicate_groups, sum(n) AS total_duplicate_rows,
       sum(n) - count(*) AS rows_to_remove, max(n) AS worst_case,
       {sql_div('sum(n)', 'count(*)', 2)} AS avg_occurrences
FROM groups WHERE n > 1 GROUP BY event_type
"""

# SQL of the rows left after repeat removal and rows removed.
DEDUP_ROW_DELTA_SQL = _GROUPS_SQL + """
SELECT count(*) AS total_rows_after, coalesce(sum(n), 0) - count(*) AS rows_removed FROM groups
"""

# SQL of repeated events left after cleaning (none when cleaning worked).
RESIDUAL_DUPLICATES_SQL = CLEAN_EVENTS_SQL + """
SELECT event_time, event_type, product_id, user_id, user_session, count(*) AS occurrences
FROM clean GROUP BY ALL HAVING count(*) > 1 LIMIT 10
"""

# SQL of rows removed as repeats for the three main event types.
DEDUP_SUMMARY_SQL = _GROUPS_SQL + """,
removed AS (SELECT event_type, sum(n) - count(*) AS r FROM groups GROUP BY event_type),
labels(event_type, action, root_cause) AS (VALUES
    ('cart', 'cart duplicates removed', 'Event flooding — frontend bug'),
    ('view', 'view duplicates removed', 'Page refreshes same session'),
    ('purchase', 'purchase duplicates removed', 'Payment page refreshes'))
SELECT action, coalesce(r, 0) AS rows_removed, root_cause
FROM labels LEFT JOIN removed USING (event_type)
"""

# SQL of the before/after comparison of the cleaning steps.
PREPROCESSING_IMPACT_SQL = CLEAN_EVENTS_SQL + f""",
raw_groups AS (
    SELECT count(*) AS g FROM (SELECT 1 FROM event_log WHERE user_session IS NOT NULL
                               GROUP BY event_time, event_type, product_id, user_id, user_session)
),
clean_groups AS (
    SELECT count(*) AS g FROM (SELECT 1 FROM clean
                               GROUP BY event_time, event_type, product_id, user_id, user_session)
)
SELECT 'Before cleaning' AS state, count(*) AS total_rows,
       count(*) FILTER (WHERE category_code IS NULL) AS null_category,
       count(*) FILTER (WHERE brand IS NULL) AS null_brand,
       count(user_session) - any_value(raw_groups.g) AS duplicates,
       count(*) FILTER (WHERE price > {PRICE_FENCE} OR price = 0) AS outliers_flagged
FROM event_log, raw_groups
UNION ALL
SELECT 'After cleaning', count(*),
       count(*) FILTER (WHERE category_code IS NULL),
       count(*) FILTER (WHERE brand IS NULL),
       count(user_session) - any_value(clean_groups.g),
       count(*) FILTER (WHERE is_price_outlier OR is_zero_price)
FROM clean, clean_groups
"""
