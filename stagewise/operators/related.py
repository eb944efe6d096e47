"""Products that shoppers look at together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewise.functions.numeric import pct, sql_pct
from stagewise.operators.activity import is_type
from stagewise.operators.clean import CLEAN_EVENTS_SQL
from stagewise.schema import VIEW
from stagewise.session import stored

RELATED = 10
#: Sessions with more products than this are not laid out in pairs.
LONG_SESSION = 1000
#: Pairs that one task counts and ranks.
PAIRS_IN_TASK = 2_000_000


def related_products(clean: DataFrame, long_session: int = LONG_SESSION) -> DataFrame:
    """The ten products most often viewed in the same session as each product.

    Every session counts, however long. Sessions of up to ``long_session`` products
    are laid out in pairs. For the longer ones, a few candidates for each product
    are enough (see ``_long_session_candidates``), and every pair then gets the number
    of long sessions that its two products share.
    """
    views = stored(
        clean.filter(is_type(VIEW) & F.col("product_id").isNotNull() & F.col("user_session").isNotNull())
        .select("user_session", "product_id")
        .distinct(),
        "session-views",
    )
    sizes = views.groupBy("user_session").count()
    long = sizes.filter(F.col("count") > long_session)
    in_short = F.sum(F.expr("count * (count - 1) div 2"))
    (expected,) = sizes.filter(F.col("count") <= long_session).agg(F.coalesce(in_short, F.lit(0))).first()
    baskets = (
        views.join(long, "user_session", "left_anti")
        .groupBy("user_session")
        .agg(F.sort_array(F.collect_list("product_id")).alias("products"))
    )
    pairs = baskets.select("products", F.posexplode("products").alias("place", "a")).select(
        "a", F.explode(F.expr("slice(products, place + 2, size(products))")).alias("b"), F.lit(1).alias("n")
    )
    in_long = stored(views.join(long, "user_session", "left_semi"), "long-session-views")
    together = (
        count_pairs(pairs.unionByName(_long_session_candidates(in_long)), expected)
        .join(in_long.select(F.col("product_id").alias("a"), "user_session"), "a", "left")
        .join(
            in_long.select(F.col("product_id").alias("b"), "user_session", F.lit(1).alias("shared")),
            ["b", "user_session"],
            "left",
        )
        .groupBy("a", "b")
        .agg((F.max("n") + F.count("shared")).alias("sessions_together"))
    )
    both_ways = F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("related_product_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("related_product_id")),
    )
    most_first = Window.partitionBy("product_id").orderBy(F.desc("sessions_together"), "related_product_id")
    best = (
        together.select(F.inline(both_ways), "sessions_together")
        .withColumn("position", F.row_number().over(most_first))
        .filter(F.col("position") <= RELATED)
    )
    sessions = views.groupBy("product_id").agg(F.count("*").alias("sessions"))
    return best.join(sessions, "product_id").select(
        "product_id",
        "position",
        "related_product_id",
        "sessions_together",
        pct("sessions_together", "sessions").alias("share_pct"),
    )


def count_pairs(pairs: DataFrame, expected: int) -> DataFrame:
    """The sum of ``n`` for each pair ``a``, ``b``, of about ``expected`` rows.

    The number of tasks follows the number of pairs, which grows faster than that of the views, so
    a task needs the same memory however large the table is.
    """
    tasks = max(expected // PAIRS_IN_TASK + 1, pairs.sparkSession.sparkContext.defaultParallelism)
    return pairs.repartition(tasks, "a", "b").groupBy("a", "b").agg(F.sum("n").alias("n"))


def _long_session_candidates(in_long: DataFrame) -> DataFrame:
    """Pairs that can be among the best only because of long sessions.

    Products that were viewed in the same long sessions are alike but for their
    ids, so the first few of each such class stand for all. A class needs the few
    products that share most long sessions with it: whatever ranks behind them
    can only get ahead by short sessions, and is then a pair already. One more
    than asked for is kept, as a product can meet itself.
    """
    # Two digests and a count tell the set of a product's sessions without gathering it.
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), "user_session")).alias(f"digest_{seed}") for seed in (1, 2)]
    alike = in_long.groupBy("product_id").agg(F.count("*").alias("sessions"), *digests)
    classes = alike.select("product_id", F.struct("sessions", "digest_1", "digest_2").alias("class"))
    by_id = Window.partitionBy("class").orderBy("product_id")
    first = classes.withColumn("place", F.row_number().over(by_id)).filter(F.col("place") <= RELATED + 1)
    members = first.join(in_long, "product_id")
    most_first = Window.partitionBy("class").orderBy(F.desc("count"), "other")
    nearest = (
        members.filter(F.col("place") == 1)
        .select("class", "user_session")
        .join(members.select(F.col("product_id").alias("other"), "user_session"), "user_session")
        .groupBy("class", "other")
        .count()
        .withColumn("place", F.row_number().over(most_first))
        .filter(F.col("place") <= RELATED + 1)
        .select("class", "other")
    )
    return (
        classes.join(nearest, "class")
        .filter(F.col("product_id") != F.col("other"))
        .select(
            F.least("product_id", "other").alias("a"),
            F.greatest("product_id", "other").alias("b"),
            F.lit(0).alias("n"),
        )
    )


# SQL of the ten products most often viewed together with each product.
RELATED_PRODUCTS_SQL = CLEAN_EVENTS_SQL + f""",
views AS (
    SELECT DISTINCT user_session, product_id FROM clean
    WHERE event_type = '{VIEW}' AND product_id IS NOT NULL AND user_session IS NOT NULL
),
pairs AS (
    SELECT a.product_id, b.product_id AS related_product_id, count(*) AS sessions_together
    FROM views a JOIN views b ON a.user_session = b.user_session AND a.product_id <> b.product_id
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id ORDER BY sessions_together DESC, related_product_id) AS position
    FROM pairs
),
sessions AS (SELECT product_id, count(*) AS n FROM views GROUP BY product_id)
SELECT product_id, position, related_product_id, sessions_together,
       {sql_pct('sessions_together', 'n')} AS share_pct
FROM ranked JOIN sessions USING (product_id) WHERE position <= {RELATED}
"""
