"""New and returning users per week on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stagewise.operators import clean, trends
from stagewise.schema import EVENT_SCHEMA

UTC = dt.timezone.utc
W1 = dt.datetime(2019, 10, 7, 12, 0, tzinfo=UTC)  # Monday of week one
W2 = W1 + dt.timedelta(days=7)
W3 = W1 + dt.timedelta(days=14)


def _event(when, event_type, user, session):
    return (when, event_type, 1, 5, "a.b", "acme", Decimal("10.00"), user, session)


def test_new_and_returning_users(spark):
    rows = [
        # User 1: new in week one, back in week three (a gap week), buys then.
        _event(W1, "view", 1, "s1"),
        _event(W3, "purchase", 1, "s2"),
        # User 2: new in week one and buys; back in week two without buying.
        _event(W1, "purchase", 2, "s3"),
        _event(W2, "view", 2, "s4"),
        # User 3: new in week two, many rows in one week count once.
        _event(W2, "view", 3, "s5"),
        _event(W2 + dt.timedelta(seconds=1), "view", 3, "s5"),
        # A row without a time has no week.
        _event(None, "view", 4, "s6"),
    ]
    cp = clean.clean_priced(clean.clean_events(spark.createDataFrame(rows, EVENT_SCHEMA)))
    got = [tuple(r) for r in trends.weekly_new_vs_returning(cp).collect()]
    assert got == [
        (dt.date(2019, 10, 7), 2, 0, Decimal("0.00"), 1, 0, Decimal("50.00"), None),
        (dt.date(2019, 10, 14), 1, 1, Decimal("50.00"), 0, 0, Decimal("0.00"), Decimal("0.00")),
        (dt.date(2019, 10, 21), 0, 1, Decimal("100.00"), 0, 1, None, Decimal("100.00")),
    ]
