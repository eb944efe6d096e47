"""Shopper profile cleaning: typed signup date and upper-case country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted signup-date layouts: (shape of the text, Spark datetime pattern).
SIGNUP_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy"),
    (r"^\d{8}$", "yyyyMMdd"),
]


def parse_signup_date(text: Column) -> Column:
    """A date from any accepted layout; other text, padded dates and impossible ones give NULL."""
    out = F.lit(None).cast("date")
    for shape, pattern in reversed(SIGNUP_FORMATS):
        out = F.when(text.rlike(shape), F.try_to_date(text, pattern)).otherwise(out)
    return out


def clean_shoppers(shoppers: DataFrame) -> DataFrame:
    return shoppers.select(
        "user_id",
        F.upper(F.col("country")).alias("country"),
        "age_group",
        "gender",
        parse_signup_date(F.col("signup_date")).alias("signup_date"),
        "loyalty_tier",
    )


# SQL of the cleaned shopper profiles.
CLEAN_SHOPPERS_SQL = """
SELECT user_id, upper(country) AS country, age_group, gender,
       CASE WHEN regexp_full_match(signup_date, '\\d{4}-\\d{2}-\\d{2}')
                 THEN try_strptime(signup_date, '%Y-%m-%d')
            WHEN regexp_full_match(signup_date, '\\d{2}/\\d{2}/\\d{4}')
                 THEN try_strptime(signup_date, '%d/%m/%Y')
            WHEN regexp_full_match(signup_date, '\\d{8}')
                 THEN try_strptime(signup_date, '%Y%m%d') END::DATE AS signup_date,
       loyalty_tier
FROM shoppers
"""
