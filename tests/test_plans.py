"""Physical plans of the reports: no row-multiplying Expand, and nothing but
aggregated rows is ever moved into a single partition."""

from __future__ import annotations

import pytest

from stagewise.operators import quality
from stagewise.plans import jobs

REPORTS = [
    "funnel_conversion",
    "funnel_conversion_by_session",
    "funnel_ordered_by_session",
    "overall_conversion",
    "conversion_by_price_tier",
    "conversion_by_day",
    "dropoff_by_stage",
    "dropoff_by_category",
    "dropoff_by_brand",
    "cart_abandonment_profile",
    "weekly_dropoff_trend",
    "category_performance",
    "brand_performance",
    "category_quadrant",
    "category_brand_conversion",
    "hourly_conversion",
    "weekend_vs_weekday",
    "wow_core_metrics",
    "wow_rolling_averages",
    "wow_by_category",
    "cumulative_revenue",
    "wow_cart_abandonment",
    "weekly_new_vs_returning",
    "revenue_by_price_tier",
    "category_efficiency",
    "brand_efficiency",
    "brand_repeat_purchase_rate",
    "conversion_by_traffic_source",
    "conversion_by_loyalty_tier",
    "channel_roi_weekly",
]

AGGREGATES = {"HashAggregate", "SortAggregate", "ObjectHashAggregate"}


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _physical(df):
    """The physical plan with its exchanges (the initial adaptive plan)."""
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    return plan


def _walk(node):
    yield node
    for child in _children(node):
        yield from _walk(child)


def _is_single_partition_exchange(node) -> bool:
    return node.nodeName() == "Exchange" and "SinglePartition" in node.toString().split("\n")[0]


def _unaggregated_leaves(node, seen_aggregate=False):
    """Leaf scans reachable from ``node`` without passing an aggregate."""
    name = node.nodeName()
    if name in AGGREGATES:
        seen_aggregate = True
    kids = _children(node)
    if not kids:
        if seen_aggregate or name in ("LocalTableScan", "ReusedExchange", "Range"):
            return []
        return [name]
    out = []
    for child in kids:
        out += _unaggregated_leaves(child, seen_aggregate)
    return out


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_shape(spark, sf001, name):
    plan = _physical(getattr(jobs, name)(spark, sf001))
    names = [n.nodeName() for n in _walk(plan)]
    assert "Expand" not in names
    for node in _walk(plan):
        if _is_single_partition_exchange(node):
            assert _unaggregated_leaves(node) == [], node.toString()


def test_checker_catches_raw_rows_in_one_partition(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    raw = jobs._raw(spark, sf001)
    ranked = raw.withColumn("k", F.row_number().over(Window.orderBy("event_time")))
    singles = [n for n in _walk(_physical(ranked)) if _is_single_partition_exchange(n)]
    assert singles and _unaggregated_leaves(singles[0])


@pytest.mark.parametrize(
    "name, table, wanted",
    [
        ("conversion_by_traffic_source", "visits", {"user_session", "traffic_source"}),
        ("conversion_by_device", "visits", {"user_session", "device_type"}),
        ("conversion_by_loyalty_tier", "shoppers", {"user_id", "loyalty_tier"}),
    ],
)
def test_dimension_scans_read_only_needed_columns(spark, sf001, name, table, wanted):
    plan = _physical(getattr(jobs, name)(spark, sf001))
    scans = [n for n in _walk(plan) if n.nodeName().startswith("Scan") and f"{table}.parquet" in n.toString()]
    assert scans
    for scan in scans:
        text = scan.toString()
        schema = text[text.index("ReadSchema: struct<") + len("ReadSchema: struct<"):].split(">")[0]
        read = {field.split(":")[0] for field in schema.split(",")}
        assert read == wanted


def test_residual_repeats_are_counted_after_rows_have_moved(spark, sf001):
    plan = _physical(quality.residual_duplicates(spark.read.parquet(f"{sf001}/event_log.parquet")))
    moves = [n for n in _walk(plan) if n.nodeName() == "Exchange" and not _is_single_partition_exchange(n)]
    assert moves and all(_unaggregated_leaves(move) for move in moves)
