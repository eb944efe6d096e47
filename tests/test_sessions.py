"""Ordered session funnel, session length by outcome, time to purchase and
brand repeat purchase on hand-made rows, checked against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from stagewise.operators import clean, retention, sessions
from stagewise.operators.ranking import exact_percentiles
from stagewise.schema import EVENT_SCHEMA, VISITS_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2019, 10, 7, 12, 0, 0, tzinfo=UTC)  # a Monday


def _at(minutes: int | None):
    return None if minutes is None else T0 + dt.timedelta(minutes=minutes)


def _event(session, event_type, minutes, product=1, brand="acme", user=1, price="10.00"):
    return (_at(minutes), event_type, product, 5, "a.b", brand, Decimal(price), user, session)


def _cp(spark, rows):
    return clean.clean_priced(clean.clean_events(spark.createDataFrame(rows, EVENT_SCHEMA)))


def _brute_force_ordered(rows):
    """For each session: (viewed in order, carted after view, bought after cart)."""
    out = {}
    for session, group in itertools.groupby(sorted(rows, key=lambda r: r[8]), key=lambda r: r[8]):
        times = {"view": [], "cart": [], "purchase": []}
        for r in group:
            if r[0] is not None and r[1] in times:
                times[r[1]].append(r[0])
        viewed = bool(times["view"])
        carted = any(c >= v for v in times["view"] for c in times["cart"])
        bought = any(
            v <= c <= p for v in times["view"] for c in times["cart"] for p in times["purchase"]
        )
        out[session] = (viewed, carted, bought)
    return out


ORDER_ROWS = [
    # In order.
    _event("a", "view", 0), _event("a", "cart", 5), _event("a", "purchase", 9),
    # Bought before carting: carted after view, but no purchase after the cart.
    _event("b", "view", 0), _event("b", "purchase", 2), _event("b", "cart", 7),
    # Cart before any view, then a view and a purchase: nothing after a view.
    _event("c", "cart", 0), _event("c", "view", 3), _event("c", "purchase", 4),
    # All three in the same second count as in order.
    _event("d", "view", 1), _event("d", "cart", 1), _event("d", "purchase", 1),
    # A cart row without a time cannot be placed.
    _event("e", "view", 0), _event("e", "cart", None), _event("e", "purchase", 3),
    # Two carts: the first before the view, the second between view and purchase.
    _event("f", "cart", 0), _event("f", "view", 10), _event("f", "cart", 11),
    _event("f", "purchase", 12),
    # Only a view.
    _event("g", "view", 0),
    # A purchase only.
    _event("h", "purchase", 0),
]


def test_ordered_flags_match_brute_force(spark):
    flags = sessions.session_order_flags(_cp(spark, ORDER_ROWS)).collect()
    got = {
        r["user_session"]: (
            r["first_view"] is not None,
            r["last_cart"] is not None and r["first_view"] is not None
            and r["last_cart"] >= r["first_view"],
            r["bought_in_order"],
        )
        for r in flags
    }
    assert got == _brute_force_ordered(ORDER_ROWS)
    assert got["a"] == (True, True, True) and got["b"] == (True, True, False)
    assert got["c"] == (True, False, False) and got["d"] == (True, True, True)
    assert got["e"] == (True, False, False) and got["f"] == (True, True, True)


def test_ordered_funnel_counts(spark):
    got = [tuple(r) for r in sessions.ordered_session_funnel(_cp(spark, ORDER_ROWS)).collect()]
    # 8 sessions; 7 viewed; carted after view a b d f; in order a d f.
    # Any order: viewed 7, viewed and carted a b c d e f, and bought too a b c d e f.
    assert [(r[0], r[1], r[2], r[3], r[4]) for r in got] == [
        (1, "Session", 8, 8, 0),
        (2, "View", 7, 7, 0),
        (3, "Cart after view", 4, 6, 2),
        (4, "Purchase after cart", 3, 6, 3),
    ]
    assert got[3][5] == Decimal("75.00") and got[3][6] == Decimal("37.50")


def test_random_sessions_match_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for s in range(60):
        for _ in range(int(rng.integers(1, 7))):
            kind = ["view", "cart", "purchase"][int(rng.integers(0, 3))]
            minute = None if rng.random() < 0.05 else int(rng.integers(0, 20))
            rows.append(_event(f"s{s}", kind, minute, product=int(rng.integers(1, 4))))
    flags = sessions.session_order_flags(_cp(spark, rows)).collect()
    got = {
        r["user_session"]: (
            r["first_view"] is not None,
            r["last_cart"] is not None and r["first_view"] is not None
            and r["last_cart"] >= r["first_view"],
            r["bought_in_order"],
        )
        for r in flags
    }
    # Repeats of one event are removed by cleaning; they change no flag.
    assert got == _brute_force_ordered(rows)


def test_duration_by_outcome(spark):
    rows = [
        _event("p1", "view", 0), _event("p1", "purchase", 1),
        _event("p2", "cart", 0), _event("p2", "purchase", 1),
        _event("a1", "cart", 0),
        _event("a2", "cart", 0),
        _event("b1", "view", 0),
        _event("b2", "view", 0),
        _event("b3", "view", 0),
    ]
    visits = spark.createDataFrame(
        [
            ("p1", 1, "email", "mobile", 100, None),
            ("p2", 1, "email", "mobile", 301, None),
            ("a1", 1, "email", "mobile", 50, None),
            ("a2", 1, "email", "mobile", None, None),
            ("b1", 1, "email", "mobile", 10, None),
            ("b2", 1, "email", "mobile", 20, None),
            # b3 has no visit row; a visit without events is not counted.
            ("zz", 1, "email", "mobile", 9999, None),
        ],
        VISITS_SCHEMA,
    )
    got = {r["outcome"]: r for r in sessions.session_duration_by_outcome(_cp(spark, rows), visits).collect()}
    assert set(got) == {"purchased", "abandoned_cart", "browsed"}
    assert (got["browsed"]["sessions"], got["browsed"]["timed_sessions"]) == (3, 2)
    assert got["browsed"]["median_duration_sec"] == Decimal("15.0")
    assert got["browsed"]["p90_duration_sec"] == Decimal("19.0")
    assert got["purchased"]["avg_duration_sec"] == Decimal("200.5")
    assert got["purchased"]["median_duration_sec"] == Decimal("200.5")
    assert (got["abandoned_cart"]["sessions"], got["abandoned_cart"]["timed_sessions"]) == (2, 1)
    assert got["abandoned_cart"]["median_duration_sec"] == Decimal("50.0")
    assert got["browsed"]["pct_of_sessions"] == Decimal("42.86")


@pytest.mark.parametrize("partitions", [1, 3])
def test_grouped_weighted_percentiles_match_numpy(spark, partitions):
    rng = np.random.default_rng(partitions)
    pdf = pd.DataFrame(
        {
            "g": rng.choice(["x", "y", "z"], 300),
            "v": rng.integers(0, 40, 300),
            "w": rng.integers(0, 4, 300),
        }
    )
    df = spark.createDataFrame(pdf)
    fractions = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {
        r["g"]: r
        for r in exact_percentiles(df, "v", fractions, by=["g"], weight="w", partitions=partitions).collect()
    }
    for g, part in pdf.groupby("g"):
        expanded = np.repeat(part["v"].to_numpy(), part["w"].to_numpy())
        if len(expanded) == 0:
            assert g not in got
            continue
        for k, f in enumerate(fractions):
            want = np.percentile(expanded, f * 100, method="linear")
            assert float(got[g][f"p{k}"]) == pytest.approx(want, abs=1e-9)


def test_brand_repeat_purchase(spark):
    week2 = 7 * 24 * 60
    rows = [
        # u1 buys acme in two weeks (names differ only in case and spaces).
        _event("s1", "purchase", 0, brand="Acme", user=1),
        _event("s2", "purchase", week2, brand="acme ", user=1),
        # u2 buys acme twice in one week: not a repeat.
        _event("s3", "purchase", 0, brand="acme", user=2),
        _event("s3", "purchase", 5, brand="acme", user=2, product=2),
        # u3 buys beta once; carts of beta are no purchases.
        _event("s4", "purchase", 0, brand="beta", user=3, price="5.50"),
        _event("s4", "cart", week2, brand="beta", user=3),
        # Unknown brand is left out.
        _event("s5", "purchase", 0, brand=None, user=4),
        _event("s6", "purchase", week2, brand=None, user=4),
    ]
    got = [tuple(r) for r in retention.brand_repeat_purchase_rate(_cp(spark, rows)).collect()]
    assert got == [
        ("acme", 2, 1, Decimal("50.00"), 4, Decimal("40.00")),
        ("beta", 1, 0, Decimal("0.00"), 1, Decimal("5.50")),
    ]


def test_view_to_purchase_seconds(spark):
    rows = [
        # A purchase before the first view does not count; the first one after it does.
        _event("a", "purchase", 0), _event("a", "view", 2), _event("a", "purchase", 5),
        _event("a", "purchase", 9, product=2),
        # Bought in the same second as the view.
        _event("b", "view", 3), _event("b", "purchase", 3),
        # Only a purchase before the view: not a buying session.
        _event("c", "purchase", 0), _event("c", "view", 4),
        # No view at all.
        _event("d", "purchase", 1),
    ]
    got = {r["user_session"]: r["seconds"]
           for r in sessions.view_to_purchase_seconds(_cp(spark, rows)).collect()}
    assert got == {"a": 180, "b": 0}
    visits = spark.createDataFrame([("a", 1, "email", "mobile", 10, None)], VISITS_SCHEMA)
    by_source = [tuple(r) for r in sessions.time_to_purchase_by_source(_cp(spark, rows), visits).collect()]
    assert by_source == [
        ("email", 1, Decimal("180.0"), Decimal("180.0"), Decimal("180.0")),
        ("unattributed", 1, Decimal("0.0"), Decimal("0.0"), Decimal("0.0")),
    ]


def test_only_first_views_of_buying_sessions_are_laid_out_for_the_join(spark, monkeypatch):
    laid_out = []
    for_every_salt = sessions._for_every_salt
    monkeypatch.setattr(sessions, "_for_every_salt", lambda df: laid_out.append(df) or for_every_salt(df))
    rows = [
        _event("a", "view", 0), _event("a", "purchase", 2),
        _event("b", "view", 0), _event("c", "purchase", 0), _event("c", "view", 1),
    ]
    found = sessions.view_to_purchase_seconds(_cp(spark, rows)).collect()
    assert [tuple(r) for r in found] == [("a", 120)]
    assert [r.user_session for r in laid_out[0].collect()] == ["a"]
