"""Level shifts, price response, bootstrap intervals, frequent paths and differences of deliveries.

All events here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from stagewise.operators import deliveries, level_shifts, paths, price_response
from stagewise.operators.confidence import segment_confidence
from stagewise.plans import jobs


def plain_bounds(series: list[int]) -> list[int]:
    """The best cuts among all that there are."""
    n = len(series)
    noise = np.mean(np.diff(series) ** 2.0) / 2 if n > 1 else 0

    def total(bounds: tuple[int, ...]) -> float:
        spread = sum(np.var(series[a:b]) * (b - a) for a, b in pairwise(bounds))
        return spread + 3 * math.log(n) * noise * (len(bounds) - 2)

    ways = [(0, *c, n) for k in range(n // 3 or 1) for c in combinations(range(3, n - 2), k)]
    ways = [w for w in ways if len(w) == 2 or min(b - a for a, b in pairwise(w)) >= 3]
    least = min(map(total, ways))
    return list(min((w for w in ways if total(w) <= least + 1e-6), key=lambda w: (len(w), w)))


def test_levels_match_trying_all_cuts():
    random = np.random.default_rng(5)
    for n in [1, 2, 5, 6, 7, 11, 15, 16]:
        for _ in range(6):
            series = (random.integers(0, 4, n) + 40 * (np.arange(n) // random.integers(3, 9))).tolist()
            assert level_shifts.level_bounds(series) == plain_bounds(series), series
    assert level_shifts.level_bounds([7] * 30) == [0, 30]
    # Two cuts are equally good here; the earlier one is taken.
    assert level_shifts.level_bounds([0] * 9 + [50] + [100] * 9) == [0, 9, 19]


def test_planted_shift_is_found_and_flat_noise_is_not(spark):
    day = dt.date(2019, 10, 1)
    noise = np.random.default_rng(1).integers(-5, 6, 40).tolist()
    rows = [(name, day + dt.timedelta(i), 100 + e + (200 if name == "up" and i >= 25 else 0))
            for name in ("up", "flat", "uncategorised") for i, e in enumerate(noise)]
    events = spark.createDataFrame(rows, "category_code string, event_date date, price int").selectExpr(
        "*", "'purchase' as event_type", "cast(event_date as timestamp) as event_time"
    )
    # A category that is only seen, on one day, has a series of days without revenue.
    view = events.limit(1).selectExpr("'seen'", "date'2019-10-20'", "1", "'view'", "timestamp'2019-10-20 08:00'")
    found = level_shifts.revenue_level_shifts(events.union(view)).orderBy("category_code", "from_date").collect()
    up = [r for r in found if r.category_code == "up"]
    assert [r.from_date for r in up][:2] == [day, day + dt.timedelta(25)]
    assert up[0].change_pct is None and up[1].change_pct == pytest.approx(100 * (up[1].mean_revenue / up[0].mean_revenue - 1))
    assert [(r.from_date, r.to_date, r.mean_revenue) for r in found if r.category_code == "seen"] == [(day, dt.date(2019, 11, 9), 0)]
    assert sum(r.category_code == "flat" for r in found) == 1
    assert level_shifts.revenue_level_shifts(events.limit(0)).collect() == []


def test_rates_fall_with_price(spark):
    """Products at prices 1 to 5, each seen by four users, of whom 3, 1, 2, 2, 0 buy."""
    rows = [("c", user, price, kind, price) for price, buyers in enumerate([3, 1, 2, 2, 0], 1) for user in range(4)
            for kind in ("view", "purchase") if kind == "view" or user < buyers]
    rows += [("c", 0, 1, "view", 9), ("c", 8, 8, "purchase", 1), ("uncategorised", 1, 1, "view", 1), ("c", 1, None, "view", 1)]
    events = spark.createDataFrame(rows, "category_code string, user_id long, product_id long, event_type string, price int")
    found = price_response.price_response(events.withColumn("price", F.col("price").cast("decimal(10,2)")))
    stretches = [(int(r.price_from), int(r.price_to), r.cases, r.bought) for r in found.orderBy("price_from").collect()]
    assert stretches == [(1, 1, 4, 3), (2, 4, 12, 5), (5, 5, 4, 0)]
    assert price_response.price_response(events.limit(0)).collect() == []


def test_intervals_match_redrawing_users_one_by_one(spark):
    random = np.random.default_rng(3)
    spent = np.where(random.random(1500) < 0.2, random.integers(1, 400, 1500), 0)
    rows = [(i, "purchase" if s else "view", int(s) or 5) for i, s in enumerate(spent)]
    events = spark.createDataFrame(rows, "user_id long, event_type string, price int").selectExpr(
        "*", "'Monday' as day_name", "cast(null as string) as price_tier", "'unknown_brand' as brand"
    )
    (found,) = segment_confidence(events).collect()
    drawn = spent[random.integers(0, 1500, (20_000, 1500))]
    rates, means = 100 * (drawn > 0).mean(1), drawn.mean(1)
    assert (found.segment, found.users) == ("Monday", 1500)
    assert found.purchase_rate_pct == pytest.approx(100 * (spent > 0).mean())
    assert found.revenue_per_user == pytest.approx(spent.mean())
    for ends, plain in (((found.rate_low, found.rate_high), rates), ((found.revenue_low, found.revenue_high), means)):
        low, high = np.percentile(plain, [2.5, 97.5])
        assert ends == pytest.approx((low, high), abs=0.1 * (high - low))
    # Neither the order of rows nor their partitions matter.
    assert segment_confidence(events.orderBy(F.desc("price")).repartition(7)).collect() == [found]
    assert segment_confidence(events.limit(0)).collect() == []


def test_a_session_with_most_events_does_not_hide_paths(spark):
    """One session switches departments 30,000 times; 2,000 others look at one thing."""
    busy = spark.range(30_000).selectExpr("'busy' user_session", "id", "if(id % 2 = 0, 'a.x', 'b') category_code")
    short = spark.range(2_000).selectExpr("cast(id as string)", "id", "if(id < 1999, 'a.y', 'c')")
    events = busy.union(short).selectExpr("*", "'view' event_type", "timestamp_seconds(1570000000 + id) event_time")
    found = paths.frequent_session_paths(events).collect()
    assert [(r.path, r.sessions, r.pct_of_sessions) for r in found] == [("view:a", 1999, pytest.approx(100 * 1999 / 2001))]
    assert paths.frequent_session_paths(events.limit(0)).collect() == []


def test_difference_names_what_changed_and_reads_only_those_days(spark, odd, scratch):
    clean = jobs._clean(spark, odd)
    one = clean.filter("event_time is not null and product_id is not null").orderBy("event_time", "product_id", "user_id", "user_session").first()
    is_one = F.lit(True)
    for name in ("event_time", "event_type", "product_id", "user_id", "user_session"):
        is_one &= F.col(name).eqNullSafe(F.lit(one[name]))
    # A text that moves to another column must not go unseen.
    swapped = clean.withColumns({
        "brand": F.when(~is_one, F.col("brand")),
        "category_code": F.when(is_one, F.concat("category_code", F.lit(" "))).otherwise(F.col("category_code")),
    })
    for name, events in {"a": clean, "b": swapped, "c": clean.filter("event_time is not null")}.items():
        deliveries.write_delivery(events, f"{scratch}/{name}")

    def difference(old: str, new: str):
        return deliveries.delivery_difference(spark, f"{scratch}/{old}", f"{scratch}/{new}")

    assert difference("a", "a").collect() == []
    assert [(r.change, r.product_id, r.changed_columns) for r in difference("a", "b").collect()] == [
        ("changed", one.product_id, "brand,category_code")
    ]
    plan = difference("a", "b")._jdf.queryExecution().toString()
    assert f"= {one.event_time.date()})" in plan.split("PartitionFilters")[-1]  # other days' folders are not read
    assert deliveries.differing_blocks(spark, f"{scratch}/a", f"{scratch}/b").count() == 1
    timeless = clean.filter("event_time is null").count()
    assert timeless and [r.change for r in difference("a", "c").collect()] == ["lost"] * timeless
    assert {r.change for r in difference("c", "a").collect()} == {"added"}
