"""How the share of viewers who buy falls as the price rises."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.operators.activity import is_type
from stagewise.operators.clean import CLEAN_EVENTS_SQL
from stagewise.schema import CATEGORY_FILL, PURCHASE, VIEW

_STRETCHES = "category_code string, low long, high long, cases long, bought long"


def _falling_rates(prices: pd.DataFrame) -> pd.DataFrame:
    """The least-squares fit of a rate that never rises with price, for the prices of one category.

    A price whose rate is not below that of the stretch before it joins that stretch, which may
    then have to join the one before. Rates are compared as exact fractions.
    """
    stretches: list[list[int]] = []
    rows = prices.sort_values("cents")
    for cents, cases, bought in zip(*(rows[c].tolist() for c in ("cents", "cases", "bought")), strict=True):
        stretch = [cents, cents, cases, bought]
        while stretches and stretch[3] * stretches[-1][2] >= stretches[-1][3] * stretch[2]:
            low, _, more_cases, more_bought = stretches.pop()
            stretch = [low, stretch[1], stretch[2] + more_cases, stretch[3] + more_bought]
        stretches.append(stretch)
    found = pd.DataFrame(stretches, columns=["low", "high", "cases", "bought"])
    found.insert(0, "category_code", prices["category_code"].iloc[0])
    return found


def price_response(cp: DataFrame) -> DataFrame:
    """Stretches of prices with one purchase rate each, per category.

    A case is a product that a user viewed, at the lowest price seen; it is bought if the user also
    bought the product. Cases are counted per price before the fit, so a category has at most one
    row for each cent up to the highest price of ``cp``, however many cases it has.
    """
    known = cp.filter(F.col("product_id").isNotNull() & (F.col("category_code") != CATEGORY_FILL))
    cases = known.groupBy("category_code", "user_id", "product_id").agg(
        F.min(F.when(is_type(VIEW), F.col("price"))).alias("price"),
        F.max(is_type(PURCHASE).cast("int")).alias("bought"),
    )
    prices = (
        cases.filter(F.col("price").isNotNull())
        .groupBy("category_code", (F.col("price") * 100).cast("long").alias("cents"))
        .agg(F.count("*").alias("cases"), F.sum("bought").alias("bought"))
    )
    price = lambda cents: (F.col(cents).cast("decimal(18,0)") / 100).cast("decimal(10,2)")
    return prices.groupBy("category_code").applyInPandas(_falling_rates, _STRETCHES).select(
        "category_code",
        price("low").alias("price_from"),
        price("high").alias("price_to"),
        "cases",
        "bought",
        (F.col("bought") / F.col("cases")).alias("purchase_rate"),
    )


# SQL of the same fit: from each stretch's end, the next one reaches to where the rate is highest.
PRICE_RESPONSE_SQL = "WITH RECURSIVE" + CLEAN_EVENTS_SQL.lstrip().removeprefix("WITH") + f""",
cases AS (
    SELECT category_code, min(price) FILTER (WHERE event_type = '{VIEW}') AS price,
           bool_or(event_type = '{PURCHASE}')::INT AS bought
    FROM cp WHERE product_id IS NOT NULL AND category_code <> '{CATEGORY_FILL}'
    GROUP BY category_code, user_id, product_id
),
sums AS (
    SELECT category_code, price, sum(count(*)) OVER w AS cases, sum(sum(bought)) OVER w AS bought
    FROM cases WHERE price IS NOT NULL GROUP BY category_code, price
    WINDOW w AS (PARTITION BY category_code ORDER BY price)
),
ends AS (
    SELECT DISTINCT category_code, 0::DECIMAL(10,2) AS price, 0::HUGEINT AS cases, 0::HUGEINT AS bought FROM sums
    UNION ALL
    SELECT category_code, best.price, best.cases, best.bought FROM (
        SELECT e.category_code, arg_max(
            {{'price': s.price, 'cases': s.cases::HUGEINT, 'bought': s.bought::HUGEINT}},
            {{'rate': (s.bought - e.bought) / (s.cases - e.cases), 'price': s.price}}) AS best
        FROM ends e JOIN sums s ON s.category_code = e.category_code AND s.price > e.price
        GROUP BY e.category_code)
),
stretches AS (
    SELECT category_code, price AS price_to, lag(price) OVER w AS before,
           cases - lag(cases) OVER w AS cases, bought - lag(bought) OVER w AS bought
    FROM ends WINDOW w AS (PARTITION BY category_code ORDER BY price)
)
SELECT t.category_code, min(s.price) AS price_from, t.price_to, t.cases::BIGINT AS cases, t.bought::BIGINT AS bought,
       t.bought / t.cases AS purchase_rate
FROM stretches t JOIN sums s ON s.category_code = t.category_code AND s.price > t.before AND s.price <= t.price_to
GROUP BY ALL
"""
