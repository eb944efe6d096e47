"""Days on which a category's daily revenue moved to a lasting new level."""

from __future__ import annotations

import datetime as dt
import math
from itertools import accumulate, pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.operators.activity import is_type
from stagewise.schema import CATEGORY_FILL, PURCHASE

#: A level lasts at least this many days.
SHORTEST = 3
#: Weight of the price of a cut; a higher one finds fewer shifts.
CUT_WEIGHT = 3
#: Totals that differ by less than this share count as equal.
TIE = 1e-9

_LEVELS = "category_code string, from_date date, to_date date, mean_revenue double, change_pct double"


def level_bounds(cents: list[int]) -> list[int]:
    """Where to cut a series: the bounds of its levels, from 0 to its length.

    The cuts make the least total of squared distances from each level's mean and a price per cut,
    which grows with the noise from day to day. Among equal totals, fewer and then earlier cuts
    win. Sums are exact integers. The best cuts are known for the end of the series first, then
    for ever longer parts of it.
    """
    n = len(cents)
    if n < 2 * SHORTEST:
        return [0, n]
    noise = sum((b - a) ** 2 for a, b in pairwise(cents)) / (2 * (n - 1))
    cut = CUT_WEIGHT * math.log(n) * noise
    sums, squares = [0, *accumulate(cents)], [0, *accumulate(c * c for c in cents)]

    def spread(start: int, end: int) -> float:
        days, total = end - start, sums[end] - sums[start]
        return (days * (squares[end] - squares[start]) - total * total) / days

    best: dict[int, tuple[float, list[int]]] = {}
    for start in range(n - SHORTEST, -1, -1):
        totals = {n: spread(start, n)}
        for end in range(start + SHORTEST, n - SHORTEST + 1):
            totals[end] = spread(start, end) + cut + best[end][0]
        limit = min(totals.values()) * (1 + TIE)
        tied = [(total, [end, *(best[end][1] if end < n else [])]) for end, total in totals.items() if total <= limit]
        best[start] = min(tied, key=lambda found: (len(found[1]), found[1]))
    return [0, *best[0][1]]


def _levels(days: pd.DataFrame) -> pd.DataFrame:
    """The levels of one category, from its days with events; other days have no revenue."""
    first, last = days["first"].iloc[0], days["last"].iloc[0]
    cents = [0] * ((last - first).days + 1)
    for day, revenue in zip(days["event_date"], days["cents"].tolist(), strict=True):
        cents[(day - first).days] = revenue
    levels, before = [], 0.0
    for start, end in pairwise(level_bounds(cents)):
        mean = sum(cents[start:end]) / (100 * (end - start))
        change = 100 * (mean / before - 1) if before else None
        dates = first + dt.timedelta(start), first + dt.timedelta(end - 1)
        levels.append((days["category_code"].iloc[0], *dates, mean, change))
        before = mean
    return pd.DataFrame(levels, columns=["category_code", "from_date", "to_date", "mean_revenue", "change_pct"])


def revenue_level_shifts(cp: DataFrame) -> DataFrame:
    """One row per level of each category's daily revenue, with its change against the one before.

    Every category covers all days from the first to the last event of ``cp``. Events are summed
    per day first, so a category reaches its task as one row per day.
    """
    revenue = F.coalesce(F.sum(F.when(is_type(PURCHASE), F.col("price"))), F.lit(0))
    daily = (
        cp.filter(F.col("event_time").isNotNull())
        .groupBy("category_code", "event_date")
        .agg((revenue * 100).cast("long").alias("cents"))
    )
    span = daily.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    known = daily.filter(F.col("category_code") != CATEGORY_FILL).crossJoin(F.broadcast(span))
    return known.groupBy("category_code").applyInPandas(_levels, _LEVELS)
