"""Related products with long sessions, and the quality of purchase scores."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import duck, same_rows
from pyspark.sql import functions as F

from stagewise.operators import clean, related
from stagewise.operators.propensity import CUTOFF, purchase_propensity
from stagewise.operators.related import RELATED_PRODUCTS_SQL, related_products
from stagewise.sources.tables import event_log

EVENTS = "event_time timestamp, event_type string, user_id long"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("long_session", [3, 25])
def test_long_sessions_count_like_all_others(spark, request, tables, long_session):
    folder = request.getfixturevalue(tables)
    found = related_products(clean.clean_events(event_log(spark, folder)), long_session)
    ok, why = same_rows(found.collect(), duck(folder).sql(RELATED_PRODUCTS_SQL).fetchall())
    assert ok, why


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    monkeypatch.setattr(related, "PAIRS_IN_TASK", 100)
    # Each pair comes twice.
    twice = F.explode(F.array(F.lit(1), F.lit(2))).alias("n")
    pairs = spark.range(1000).select((F.col("id") % 7).alias("a"), F.col("id").alias("b"), twice)
    counted = related.count_pairs(pairs, 2000)
    assert counted.filter("n = 3").count() == 1000
    assert max(r["count"] for r in counted.groupBy(F.spark_partition_id()).count().collect()) < 200


def scores(cp):
    return {row.user_id: (row.score, row.bought) for row in purchase_propensity(cp).collect()}


def test_buyers_score_higher_and_scores_match_the_rate(spark, sf001):
    found = scores(clean.clean_priced(clean.clean_events(event_log(spark, sf001))))
    buyers = [score for score, bought in found.values() if bought]
    others = [score for score, bought in found.values() if not bought]
    wins = sum((b > o) + (b == o) / 2 for b in buyers for o in others)
    assert wins >= 0.7 * len(buyers) * len(others)
    mean, rate = sum(buyers + others) / len(found), len(buyers) / len(found)
    assert rate / 2 <= mean <= 2 * rate


def test_later_events_change_no_score(spark, sf001):
    cp = clean.clean_priced(clean.clean_events(event_log(spark, sf001)))
    whole, cut = scores(cp), scores(cp.filter(F.col("event_time") < CUTOFF))
    assert whole.keys() == cut.keys()
    assert all(abs(whole[user][0] - cut[user][0]) < 1e-6 for user in whole)
    assert not any(bought for _, bought in cut.values())


def test_without_anything_to_learn_all_scores_are_equal(spark):
    day = dt.timedelta(days=1)
    rows = [(CUTOFF - day, "view", 1), (CUTOFF, "purchase", 1), (CUTOFF - 2 * day, "cart", 2)]
    rows += [(CUTOFF + 14 * day, "purchase", 2), (CUTOFF, "purchase", 3), (None, "view", 4)]
    assert scores(spark.createDataFrame(rows, EVENTS)) == {1: (0.5, True), 2: (0.5, False)}
    assert scores(spark.createDataFrame([], EVENTS)) == {}
