"""Clean-table rules on hand-made rows, including the odd cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stagewise.operators import clean
from stagewise.schema import EVENT_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2019, 11, 3, 23, 59, 59, tzinfo=UTC)  # a Sunday


def _rows(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_repeat_survivor_fill_and_labels(spark):
    rows = [
        # Repeats of one event: the lowest price survives, then the lowest brand.
        (T0, "view", 1, 10, None, "zeta", Decimal("5.00"), 7, "s"),
        (T0, "view", 1, 10, None, "alpha", Decimal("5.00"), 7, "s"),
        (T0, "view", 1, 10, "x.y", None, Decimal("9.00"), 7, "s"),
        (T0, "view", 1, 10, "x.y", "beta", None, 7, "s"),
        # No session: dropped.
        (T0, "cart", 2, 10, "x.y", "beta", Decimal("1.00"), 7, None),
        # Null time and null price.
        (None, "purchase", 3, 10, "x.y", "beta", None, None, "s"),
        (dt.datetime(2019, 9, 30, 23, 0, tzinfo=UTC), "remove_from_cart", 4, 10, "x", "b",
         Decimal("800.00"), 8, "t"),
    ]
    got = clean.clean_events(_rows(spark, rows)).orderBy("product_id").collect()
    assert len(got) == 3
    first, nulls, early = got
    assert (first["price"], first["brand"], first["category_code"]) == (
        Decimal("5.00"), "alpha", "uncategorised")
    assert first["day_of_week"] == 0 and first["day_name"] == "Sunday" and first["is_weekend"]
    assert first["event_week"] == dt.date(2019, 10, 28)
    assert first["month_name"] == "November 2019" and first["price_tier"] == "Budget (0-50)"
    assert first["funnel_stage"] == "Stage 2 — View"
    assert nulls["event_date"] is None and nulls["day_name"] is None
    assert nulls["month_name"] == "Other" and nulls["price_tier"] == "High-value (798+)"
    assert nulls["is_price_outlier"] is None
    assert early["is_spillover"] and early["is_price_outlier"] and early["funnel_stage"] == "Unknown"
    assert early["month_name"] == "Other"


def test_duplicate_preview_lists_surplus_copies(spark):
    from stagewise.operators import quality

    rows = [(T0, "view", 1, 10, "x", "b", Decimal("1.00"), 7, "s")] * 5
    rows += [(T0, "cart", 2, 10, "x", "b", Decimal("1.00"), 7, "s")] * 2
    rows += [(T0, "purchase", 3, 10, "x", "b", Decimal("1.00"), 7, "s")]
    # Rows without a session are not repeats of anything.
    rows += [(T0, "view", 4, 10, "x", "b", Decimal("1.00"), 7, None)] * 3
    raw = _rows(spark, rows)
    every = sorted((r["product_id"], r["row_num"]) for r in quality.duplicate_preview(raw, 20).collect())
    assert every == [(1, 2), (1, 3), (1, 4), (1, 5), (2, 2)]
    few = quality.duplicate_preview(raw, 2).collect()
    assert len(few) == 2
    assert all((r["product_id"], r["row_num"]) in every for r in few)


def test_ranges_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(clean, "ROWS_IN_RANGE", 100)
    rows = [(T0 + dt.timedelta(seconds=i), "view", i, 10, "x", "b", Decimal("1.00"), 7, "s") for i in range(2000)]
    kept = clean.remove_repeats(_rows(spark, rows)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in kept) == 2000
    assert max(r["count"] for r in kept) < 400


def test_ranges_of_users_keep_them_together_and_spread_a_busy_session(spark, monkeypatch):
    monkeypatch.setattr(clean, "ROWS_IN_RANGE", 100)
    # Every other event belongs to user 0, who has a single session.
    users = [i % 100 if i % 2 else 0 for i in range(2000)]
    rows = [(T0 + dt.timedelta(seconds=i), "view", i, 10, "x", "b", Decimal("1.00"), u, f"s{u}")
            for i, u in enumerate(users)]
    kept = clean.clean_events(_rows(spark, rows), ranges_of=clean.BY_USER).withColumn("range", F.spark_partition_id())
    sizes = [r["count"] for r in kept.groupBy("range").count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 400
    # A border between two ranges splits one user at most.
    assert kept.select("user_id", "range").distinct().count() <= len(set(users)) + len(sizes)
