"""Totals that separate reports must agree on, over whole test tables."""

from __future__ import annotations

import os

import pytest

from stagewise.operators import clean
from stagewise.plans import jobs
from stagewise.sources.tables import event_log


def _sum(df, column):
    return sum((r[column] or 0) for r in df.select(column).collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_purchases_and_revenue_agree_across_reports(spark, tables_dir):
    # Hour and week need an event time; the weekend split, price tiers,
    # spend tenths and value segments count every clean-priced row.
    hourly = jobs.hourly_conversion(spark, tables_dir)
    weekly = jobs.wow_core_metrics(spark, tables_dir)
    weekend = jobs.weekend_vs_weekday(spark, tables_dir)
    deciles = jobs.revenue_concentration(spark, tables_dir)
    segments = jobs.high_value_users(spark, tables_dir)
    tiers = jobs.revenue_by_price_tier(spark, tables_dir).filter("price_tier <> 'High-value (798+)'")

    assert _sum(hourly, "total_purchases") == _sum(weekly, "total_purchases")
    assert _sum(hourly, "total_revenue") == _sum(weekly, "total_revenue")

    # Price tiers also count purchases without a user.
    unowned = clean.clean_events(event_log(spark, tables_dir)).filter(
        "event_type = 'purchase' and user_id is null and price > 0 and not is_price_outlier"
    )
    assert _sum(weekend, "total_purchases") + unowned.count() == _sum(tiers, "total_purchases")
    revenue = _sum(weekend, "total_revenue")
    assert revenue + (_sum(unowned, "price") or 0) == _sum(tiers, "total_revenue")
    assert revenue == _sum(deciles, "decile_revenue") == _sum(segments, "total_spend")
    assert revenue >= _sum(hourly, "total_revenue")


def test_buyer_counts_agree(spark, tables_dir):
    funnel = {r["stage_name"]: r["users"] for r in jobs.funnel_conversion(spark, tables_dir).collect()}
    deciles = jobs.revenue_concentration(spark, tables_dir)
    segments = jobs.high_value_users(spark, tables_dir)
    assert _sum(deciles, "users") == _sum(segments, "users") == funnel["Purchase"]


def test_carters_split_into_converted_and_abandoned(spark, tables_dir):
    funnel = {r["stage_name"]: r["users"] for r in jobs.funnel_conversion(spark, tables_dir).collect()}
    profile = {r["user_segment"]: r["users"] for r in jobs.cart_abandonment_profile(spark, tables_dir).collect()}
    assert profile["Converted"] + profile["Abandoned"] == funnel["Cart"]
    assert profile["Abandoned"] == funnel["Cart abandon"]
    assert funnel["Cart abandon"] >= funnel["Cart"] - funnel["Purchase"]


def test_weekly_totals_cover_timed_rows(spark, tables_dir):
    weekly = jobs.wow_core_metrics(spark, tables_dir)
    cumulative = jobs.cumulative_revenue(spark, tables_dir).orderBy("event_week").collect()
    assert _sum(weekly, "total_revenue") == cumulative[-1]["cumulative_revenue"]
    assert cumulative[-1]["cumulative_revenue"] == _sum(jobs.cumulative_revenue(spark, tables_dir), "weekly_revenue")
