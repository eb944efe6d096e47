"""Price outliers: interquartile fences, flag counts and checks.

Exact quartiles use ``ranking.exact_percentiles`` (distributed, one row per
distinct price). The one-row fence table is cross-joined by broadcast: its
size is one row by construction. ``approx_price_fences`` is the one-pass
alternative for very large inputs, with bounded memory per task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.functions.numeric import pct, sql_pct
from stagewise.operators.clean import CLEAN_EVENTS_SQL
from stagewise.operators.ranking import exact_percentiles

_DEC = T.DecimalType(18, 2)
IQR_K = Decimal("1.5")


def price_iqr_bounds(clean: DataFrame) -> DataFrame:
    """p25, p75, iqr and the 1.5*IQR fences of positive prices, rounded to cents."""
    q = exact_percentiles(clean.filter(F.col("price") > 0), "price", [0.25, 0.75])
    iqr = F.col("p1") - F.col("p0")
    return q.select(
        F.round(F.col("p0"), 2).cast(_DEC).alias("p25"),
        F.round(F.col("p1"), 2).cast(_DEC).alias("p75"),
        F.round(iqr, 2).cast(_DEC).alias("iqr"),
        F.round(F.col("p0") - F.lit(IQR_K) * iqr, 2).cast(_DEC).alias("lower_fence"),
        F.round(F.col("p1") + F.lit(IQR_K) * iqr, 2).cast(_DEC).alias("upper_fence"),
    )


def _with_fence(clean: DataFrame) -> DataFrame:
    fence = price_iqr_bounds(clean).select("upper_fence")
    return clean.crossJoin(F.broadcast(fence))


def outlier_counts(clean: DataFrame) -> DataFrame:
    """Rows above the computed upper fence and rows with zero price."""
    df = _with_fence(clean)
    counts = df.agg(
        F.count_if(F.col("price") > F.col("upper_fence")).alias("above_upper_fence"),
        F.count_if(F.col("price") == 0).alias("zero_price"),
    )
    return counts.select(
        "above_upper_fence",
        "zero_price",
        (F.col("above_upper_fence") + F.col("zero_price")).alias("total_to_flag"),
    )


def outlier_by_event_type(clean: DataFrame) -> DataFrame:
    """Zero-price and above-fence rows per event type."""
    df = _with_fence(clean)
    grouped = df.groupBy("event_type").agg(
        F.count_if(F.col("price") == 0).alias("zero_price"),
        F.count_if(F.col("price") > F.col("upper_fence")).alias("above_fence"),
        F.count("*").alias("total_rows"),
    )
    return grouped.select(
        "event_type",
        "zero_price",
        "above_fence",
        "total_rows",
        pct("zero_price", "total_rows").alias("zero_pct"),
    ).orderBy(F.desc("total_rows"), "event_type")


def verify_quality_flags(clean: DataFrame) -> DataFrame:
    """Counts of each price flag and of rows with both flags false."""
    out, zero = F.col("is_price_outlier"), F.col("is_zero_price")
    return clean.agg(
        F.count_if(out).alias("flagged_outliers"),
        F.count_if(zero).alias("flagged_zero_price"),
        F.count_if(~out & ~zero).alias("clean_price_rows"),
        F.count("*").alias("total_rows"),
    )


def outlier_summary(clean: DataFrame) -> DataFrame:
    """The outlier step as labelled metrics with method notes."""
    bounds = price_iqr_bounds(clean)
    flags = verify_quality_flags(clean)
    both = bounds.crossJoin(flags)
    rows = [
        ("IQR upper fence", F.col("upper_fence").cast("string"),
         "P75 + 1.5 x IQR of positive prices (exact continuous percentiles)"),
        ("Outlier rows flagged", F.col("flagged_outliers").cast("string"),
         "is_price_outlier = price above the fixed report fence; rows kept"),
        ("Zero-price rows flagged", F.col("flagged_zero_price").cast("string"),
         "is_zero_price = price equal to 0; rows kept"),
        ("Clean-price rows", F.col("clean_price_rows").cast("string"),
         "Neither flag set; the base of the funnel and revenue reports"),
    ]
    return both.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), v.alias("value"), F.lit(d).alias("method"))
                    for m, v, d in rows
                ]
            )
        )
    )


def approx_price_fences(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error about 1/accuracy) and fences in one pass."""
    q = clean.filter(F.col("price") > 0).agg(
        F.percentile_approx(F.col("price").cast("double"), [0.25, 0.75], accuracy).alias("q")
    )
    p25, p75 = F.col("q")[0], F.col("q")[1]
    iqr = p75 - p25
    return q.select(
        p25.alias("p25"),
        p75.alias("p75"),
        iqr.alias("iqr"),
        (p25 - 1.5 * iqr).alias("lower_fence"),
        (p75 + 1.5 * iqr).alias("upper_fence"),
    )


def _dec(expr: str) -> str:
    return f"round(CAST({expr} AS DECIMAL(38,8)), 2)"


_QUARTILES_SQL = CLEAN_EVENTS_SQL + """,
q AS (
    SELECT quantile_cont(CAST(price AS DOUBLE), 0.25) AS p25,
           quantile_cont(CAST(price AS DOUBLE), 0.75) AS p75
    FROM clean WHERE price > 0
)"""

# SQL of the exact quartiles and 1.5*IQR fences of positive prices.
PRICE_IQR_BOUNDS_SQL = _QUARTILES_SQL + f"""
SELECT {_dec('p25')} AS p25, {_dec('p75')} AS p75, {_dec('p75 - p25')} AS iqr,
       {_dec('p25 - 1.5 * (p75 - p25)')} AS lower_fence,
       {_dec('p75 + 1.5 * (p75 - p25)')} AS upper_fence
FROM q
"""

_FENCE_SQL = _QUARTILES_SQL + f""",
fence AS (SELECT {_dec('p75 + 1.5 * (p75 - p25)')} AS upper_fence FROM q)"""

# SQL of rows above the computed fence and rows with zero price.
OUTLIER_COUNTS_SQL = _FENCE_SQL + """
SELECT count(*) FILTER (WHERE price > upper_fence) AS above_upper_fence,
       count(*) FILTER (WHERE price = 0) AS zero_price,
       count(*) FILTER (WHERE price > upper_fence) + count(*) FILTER (WHERE price = 0) AS total_to_flag
FROM clean, fence
"""

# SQL of zero-price and above-fence rows per event type.
OUTLIER_BY_EVENT_TYPE_SQL = _FENCE_SQL + f"""
SELECT event_type, count(*) FILTER (WHERE price = 0) AS zero_price,
       count(*) FILTER (WHERE price > upper_fence) AS above_fence,
       count(*) AS total_rows,
       {sql_pct('count(*) FILTER (WHERE price = 0)', 'count(*)')} AS zero_pct
FROM clean, fence GROUP BY event_type
"""

# SQL of the price-flag check of the clean table.
VERIFY_QUALITY_FLAGS_SQL = CLEAN_EVENTS_SQL + """
SELECT count(*) FILTER (WHERE is_price_outlier) AS flagged_outliers,
       count(*) FILTER (WHERE is_zero_price) AS flagged_zero_price,
       count(*) FILTER (WHERE NOT is_price_outlier AND NOT is_zero_price) AS clean_price_rows,
       count(*) AS total_rows
FROM clean
"""
