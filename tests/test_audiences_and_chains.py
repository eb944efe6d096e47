"""Audiences from daily summaries, and credit from chains of sources, with known answers.

All events here are made up for the tests.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stagewise.operators import attribution, audiences
from stagewise.plans import jobs
from stagewise.sources.tables import visits as read_visits


def test_large_audiences_stay_within_three_percent(spark):
    """A day of 400,000 viewers, a twentieth of whom buy three weeks later."""
    events = spark.range(420_000).selectExpr(
        "id % 400000 as user_id",
        "if(id < 400000, 'view', 'purchase') as event_type",
        "timestamp_seconds(1570000000 + if(id < 400000, 0, 21 * 86400)) as event_time",
    )
    daily = audiences.daily_audiences(events.withColumn("event_date", F.to_date("event_time")))
    found = [tuple(r)[1:] for r in audiences.audience_reach(daily).orderBy("event_date").collect()]
    exact = [(400_000, 400_000, 0, 0), (0, 400_000, 20_000, 20_000)]
    assert found == [pytest.approx(row, rel=0.03) for row in exact]


def test_a_new_day_replaces_only_its_own_summary(spark, scratch):
    def day(number: int, users: int):
        made = spark.range(users).selectExpr("id user_id", "'view' event_type", f"timestamp'2019-10-0{number} 10:00' event_time")
        return made.withColumn("event_date", F.to_date("event_time"))

    path = f"{scratch}/audiences"
    for number, users in ((1, 10), (2, 5), (2, 20), (3, 0)):
        audiences.write_daily_audiences(day(number, users), path)
    found = audiences.audience_reach(audiences.read_daily_audiences(spark, path))
    assert sorted((r.event_date.day, r.viewers_7d) for r in found.collect()) == [(1, 10), (2, 20)]


def plain_effects(paths: list[tuple[list[str], bool]]) -> dict[str, float]:
    """Removal effects by walking the chain step by step until nobody is left on it."""
    steps = defaultdict(Counter)
    for sources, bought in paths:
        for a, b in zip(["start", *sources], [*sources, "bought" if bought else "lost"], strict=True):
            steps[a][b] += 1

    def chance(without: str | None = None) -> float:
        there, done = {"start": 1.0}, 0.0
        for _ in range(2000):
            after = defaultdict(float)
            for state, share in there.items():
                for target, n in steps[state].items():
                    if target != without:
                        after[target] += share * n / steps[state].total()
            done += after.pop("bought", 0.0)
            after.pop("lost", None)
            there = after
        return done

    return {name: 1 - chance(name) / chance() for name in steps if name != "start"}


def test_chain_credit_matches_walking_the_chain(spark, sf001):
    cp, visits = jobs._cp(spark, sf001), read_visits(spark, sf001)
    source = {r.user_session: r.traffic_source for r in visits.collect()}
    sessions: dict[tuple, list] = {}
    revenue = 0
    for r in cp.filter("event_time is not null").select("user_id", "user_session", "event_time", "event_type", "price").collect():
        held = sessions.setdefault((r.user_id, r.user_session), [r.event_time, False])
        held[0] = min(held[0], r.event_time)
        if r.event_type == "purchase":
            held[1] = True
            revenue += r.price
    paths, before, number = [], None, Counter()
    for (user, start, session), bought in sorted(((u, t, s), b) for (u, s), (t, b) in sessions.items()):
        name = source.get(session) or attribution.UNATTRIBUTED
        number[name] += 1
        if user != before or paths[-1][1]:
            paths.append([[], False])
        paths[-1][0].append(name)
        paths[-1][1], before = bought, user
    expected = plain_effects(paths)
    found = attribution.markov_attribution(cp, visits).collect()
    assert {r.traffic_source: r.sessions for r in found} == number
    assert {r.traffic_source: r.removal_effect for r in found} == pytest.approx(expected)
    assert sum(r.revenue for r in found) == pytest.approx(float(revenue))
    assert all(r.revenue == pytest.approx(float(revenue) * r.removal_effect / sum(expected.values())) for r in found)


def test_chain_credit_without_purchases_or_events(spark, sf001):
    cp, visits = jobs._cp(spark, sf001).filter("event_type <> 'purchase'"), read_visits(spark, sf001)
    found = attribution.markov_attribution(cp, visits).collect()
    assert found and {(r.removal_effect, r.revenue) for r in found} == {(None, 0.0)}
    assert attribution.markov_attribution(cp.limit(0), visits).collect() == []
