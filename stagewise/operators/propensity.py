"""How likely each shopper is to buy in the coming two weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.operators.activity import is_type
from stagewise.schema import CART, PURCHASE, VIEW
from stagewise.session import stored

CUTOFF = dt.datetime(2019, 11, 18, tzinfo=dt.timezone.utc)
HORIZON = dt.timedelta(days=14)
#: Days before a moment over which each kind of event is counted.
LOOKBACKS = (3, 10, 30)
#: Users without an event in the longest lookback are taken to be idle for this many days.
LONGEST_IDLE = 30
REGULARISATION = 0.01


def _state(moment: dt.datetime) -> list[Column]:
    """What is known of a user at ``moment``, and whether a purchase follows within the horizon."""
    time, now = F.col("event_time"), F.lit(moment)
    known = time < now
    counts = [
        F.count_if(is_type(kind) & known & (time >= F.lit(moment - dt.timedelta(days=days)))).alias(
            f"{kind}_{days}d"
        )
        for kind in (VIEW, CART, PURCHASE)
        for days in LOOKBACKS
    ]
    idle = (F.unix_seconds(now) - F.unix_seconds(F.max(F.when(known, time)))) / 86400
    follows = is_type(PURCHASE) & ~known & (time < F.lit(moment + HORIZON))
    return [
        *counts,
        F.least(idle, F.lit(float(LONGEST_IDLE))).alias("idle_days"),
        (F.count_if(known) > 0).alias("seen"),
        (F.count_if(follows) > 0).alias("bought"),
    ]


def _features(users: DataFrame, moment: str) -> DataFrame:
    """Users seen before a moment, with their state then as one vector."""
    seen = users.select("user_id", f"{moment}.*").filter("seen")
    names = [name for name in seen.columns if name not in ("user_id", "seen", "bought")]
    scaled = seen.select("user_id", "bought", *[F.log1p(name).alias(name) for name in names])
    return VectorAssembler(inputCols=names, outputCol="features").transform(scaled)


def purchase_propensity(cp: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Probability of a purchase in the two weeks from ``cutoff``, beside what happened.

    A logistic regression learns from the two weeks before the cutoff: what users
    had done by then, and who bought. It is then applied to what they had done
    by the cutoff, so no later event touches a score. Events are folded to one row
    per user first. If nobody or everybody bought in the weeks to learn from,
    there is nothing to tell users apart by and all get the same smoothed rate.
    """
    users = stored(
        cp.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("user_id")
        .agg(F.struct(*_state(cutoff - HORIZON)).alias("earlier"), F.struct(*_state(cutoff)).alias("now")),
        "user-states",
    )
    past = _features(users, "earlier").withColumn("label", F.col("bought").cast("double"))
    now = _features(users, "now")
    seen = past.agg(F.count("*").alias("users"), F.count_if("bought").alias("buyers")).first()
    if 0 < seen.buyers < seen.users:
        model = LogisticRegression(regParam=REGULARISATION).fit(past)
        score = vector_to_array("probability")[1]
        return model.transform(now).select("user_id", score.alias("score"), "bought")
    rate = (seen.buyers + 1) / (seen.users + 2)
    return now.select("user_id", F.lit(rate).alias("score"), "bought")
