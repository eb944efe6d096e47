"""Per-unit activity: the shared two-level aggregate behind the funnel reports.

Counting "users with at least one X row" per segment is done in two steps:
``groupBy(segment, unit)`` with conditional counts, then ``groupBy(segment)``
counting units whose count is positive. Both steps are hash aggregations
with map-side partial aggregation, so a very active unit (a crawler account
with a tenth of all rows) is folded to one row per map task before the
shuffle. This replaces several ``COUNT(DISTINCT CASE ...)`` expressions,
which Spark would plan as an ``Expand`` multiplying every input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.schema import CART, PURCHASE, VIEW


def is_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def purchase_price() -> Column:
    """Price of purchase rows, NULL elsewhere."""
    return F.when(is_type(PURCHASE), F.col("price"))


def type_counts() -> list[Column]:
    """Row counts of the three funnel actions and purchase revenue."""
    return [
        F.count_if(is_type(VIEW)).alias("view_rows"),
        F.count_if(is_type(CART)).alias("cart_rows"),
        F.count_if(is_type(PURCHASE)).alias("purchase_rows"),
        F.sum(purchase_price()).alias("revenue"),
    ]


def unit_activity(df: DataFrame, unit: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per (by..., unit) with view/cart/purchase row counts and revenue."""
    return df.groupBy(*by, unit).agg(*type_counts())


def segment_funnel(df: DataFrame, unit: str, by: Sequence[str]) -> DataFrame:
    """Per segment: units with a view, cart or purchase row, rows and revenue."""
    per_unit = unit_activity(df, unit, by)
    return per_unit.groupBy(*by).agg(
        F.count("*").alias("units"),
        F.count_if(F.col("view_rows") > 0).alias("viewers"),
        F.count_if(F.col("cart_rows") > 0).alias("carters"),
        F.count_if(F.col("purchase_rows") > 0).alias("purchasers"),
        F.sum("purchase_rows").alias("total_purchases"),
        F.sum("revenue").alias("total_revenue"),
    )


def unit_funnel_flags(df: DataFrame, unit: str) -> DataFrame:
    """Per unit: row counts by type and the most views of any one product."""
    per_product = df.groupBy(unit, "product_id").agg(*type_counts())
    return per_product.groupBy(unit).agg(
        F.sum("view_rows").alias("view_rows"),
        F.sum("cart_rows").alias("cart_rows"),
        F.sum("purchase_rows").alias("purchase_rows"),
        F.max("view_rows").alias("max_views_one_product"),
        F.sum("revenue").alias("revenue"),
    )


def distinct_per(df: DataFrame, by: Sequence[str], what: str, name: str) -> DataFrame:
    """Number of distinct non-null ``what`` values per ``by`` group."""
    return (
        df.filter(F.col(what).isNotNull())
        .select(*by, what)
        .distinct()
        .groupBy(*by)
        .agg(F.count("*").alias(name))
    )
