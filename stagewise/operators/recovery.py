"""What shoppers who never bought still have in their carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewise.operators.activity import is_type
from stagewise.operators.clean import CLEAN_EVENTS_SQL
from stagewise.schema import CART, PURCHASE

REMOVE = "remove_from_cart"


def cart_recovery_list(clean: DataFrame, shoppers: DataFrame) -> DataFrame:
    """One row per product that a user carted, never removed since, and who never bought anything.

    Brand, category and price are those of the latest cart event. Users without
    a profile stay in the list. Events are first folded to one row per user and
    product, so a very active user costs no more than the products touched.
    """
    acted = clean.filter(F.col("user_id").isNotNull() & F.col("event_type").isin(CART, PURCHASE, REMOVE))
    carted = is_type(CART) & F.col("event_time").isNotNull() & F.col("product_id").isNotNull()
    item = F.struct(F.col("event_time").alias("last_cart_time"), "brand", "category_code", "price")
    latest_first = F.struct(-F.unix_micros("event_time"), "user_session")
    products = acted.groupBy("user_id", "product_id").agg(
        F.min_by(item, F.when(carted, latest_first)).alias("item"),
        F.max(F.when(is_type(REMOVE), F.col("event_time"))).alias("removed"),
        F.count_if(is_type(PURCHASE)).alias("purchases"),
    )
    bought = F.sum("purchases").over(Window.partitionBy("user_id"))
    waiting = products.withColumn("bought", bought).filter(
        (F.col("bought") == 0)
        & F.col("item").isNotNull()
        & (F.col("removed").isNull() | (F.col("removed") < F.col("item.last_cart_time")))
    )
    profiles = shoppers.select("user_id", F.upper("country").alias("country"), "loyalty_tier")
    return waiting.select("user_id", "product_id", "item.*").join(profiles, "user_id", "left")


# SQL of the carts of users who never bought.
CART_RECOVERY_LIST_SQL = CLEAN_EVENTS_SQL + f""",
known AS (SELECT * FROM clean WHERE user_id IS NOT NULL),
carts AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, product_id ORDER BY event_time DESC, user_session) AS place
    FROM known WHERE event_type = '{CART}' AND event_time IS NOT NULL AND product_id IS NOT NULL
)
SELECT c.user_id, c.product_id, c.event_time AS last_cart_time, c.brand, c.category_code, c.price,
       upper(s.country) AS country, s.loyalty_tier
FROM carts c LEFT JOIN shoppers s USING (user_id)
WHERE place = 1
  AND c.user_id NOT IN (SELECT user_id FROM known WHERE event_type = '{PURCHASE}')
  AND NOT EXISTS (SELECT 1 FROM known r WHERE r.event_type = '{REMOVE}' AND r.user_id = c.user_id
                  AND r.product_id = c.product_id AND r.event_time >= c.event_time)
"""
