"""From delivered text files to the clean event table, with every line accounted for."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.operators import clean
from stagewise.operators.clean import CLEAN_EVENTS_SQL
from stagewise.sources import text_load


def load_and_clean(text: DataFrame, out_dir: str) -> DataFrame:
    """Load and clean ``text`` and say what each of seven steps did to its rows.

    Writes ``events`` (typed lines), ``quarantine`` (lines with a bad value) and
    ``clean`` under ``out_dir``, replacing what is there, so a second run leaves the
    same tables. The last row count is that of the table as written.
    """
    spark = text.sparkSession
    events, quarantine, cleaned = (os.path.join(out_dir, x) for x in ("events", "quarantine", "clean"))
    loaded = text_load.load_with_quarantine(text, events, quarantine)
    clean.write_clean_table(clean.clean_events(loaded), cleaned)
    before = loaded.agg(
        F.count("*").alias("good"),
        F.count_if(F.col("category_code").isNull()).alias("no_category"),
        F.count_if(F.col("brand").isNull()).alias("no_brand"),
        F.count_if(F.col("user_session").isNull()).alias("no_session"),
    )
    after = clean.read_clean_table(spark, cleaned).agg(
        F.count("*").alias("clean"),
        F.count_if("is_price_outlier").alias("high"),
        F.count_if("is_zero_price").alias("zero"),
    )
    lines = text.agg(F.count("*").alias("lines"))
    good, tracked, kept = F.col("good"), F.col("good") - F.col("no_session"), F.col("clean")
    steps = [
        ("load typed lines, set bad ones aside", F.col("lines"), F.col("lines") - good, good),
        ("fill category_code", good, F.col("no_category"), good),
        ("fill brand", good, F.col("no_brand"), good),
        ("drop rows without user_session", good, F.col("no_session"), tracked),
        ("remove repeated events", tracked, tracked - kept, kept),
        ("flag high prices", kept, F.col("high"), kept),
        ("flag zero prices", kept, F.col("zero"), kept),
    ]
    rows = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(action).alias("action"),
            rows_in.alias("rows_in"),
            affected.alias("rows_affected"),
            rows_out.alias("rows_out"),
        )
        for step, (action, rows_in, affected, rows_out) in enumerate(steps, 1)
    ]
    return lines.crossJoin(before).crossJoin(after).select(F.inline(F.array(*rows)))


# SQL of the seven steps over a relation named event_text.
LOAD_AND_CLEAN_SQL = (
    f"WITH lines AS ({text_load.TYPED_LINES_SQL}), event_log AS (SELECT * FROM lines WHERE NOT is_bad),"
    + CLEAN_EVENTS_SQL.strip().removeprefix("WITH")
    + """,
n AS (
    SELECT (SELECT count(*) FROM lines) AS lines, (SELECT count(*) FROM event_log) AS good,
           (SELECT count(*) FROM filled) AS tracked, (SELECT count(*) FROM clean) AS kept
)
SELECT 1 AS step, 'load typed lines, set bad ones aside' AS action, lines AS rows_in,
       lines - good AS rows_affected, good AS rows_out FROM n
UNION ALL SELECT 2, 'fill category_code', good, (SELECT count(*) FROM event_log WHERE category_code IS NULL), good FROM n
UNION ALL SELECT 3, 'fill brand', good, (SELECT count(*) FROM event_log WHERE brand IS NULL), good FROM n
UNION ALL SELECT 4, 'drop rows without user_session', good, good - tracked, tracked FROM n
UNION ALL SELECT 5, 'remove repeated events', tracked, tracked - kept, kept FROM n
UNION ALL SELECT 6, 'flag high prices', kept, (SELECT count(*) FROM clean WHERE is_price_outlier), kept FROM n
UNION ALL SELECT 7, 'flag zero prices', kept, (SELECT count(*) FROM clean WHERE is_zero_price), kept FROM n
"""
)
