"""Write the report suite as CSV files with a header row.

The clean table is built and written once, with the events of a user side by
side, as most reports count users; every report reads that checkpoint. Each report result is small (tens of rows), so it is written
as a single CSV file per report folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.operators import clean, funnel, segments, trends, users
from stagewise.plans import summaries
from stagewise.session import stored
from stagewise.sources import tables

# Report name -> function of (clean table, clean-priced rows).
REPORTS = {
    "funnel_conversion": lambda c, cp: funnel.funnel_conversion(cp),
    "overall_conversion_summary": lambda c, cp: funnel.overall_conversion(c),
    "conversion_by_tier": lambda c, cp: funnel.conversion_by_price_tier(cp),
    "conversion_by_day": lambda c, cp: funnel.conversion_by_day(cp),
    "dropoff_by_stage": lambda c, cp: funnel.dropoff_by_stage(cp),
    "dropoff_by_category": lambda c, cp: segments.dropoff_by_category(cp),
    "dropoff_by_brand": lambda c, cp: segments.dropoff_by_brand(cp),
    "cart_abandonment_profile": lambda c, cp: funnel.cart_abandonment_profile(cp),
    "weekly_dropoff_trend": lambda c, cp: trends.weekly_dropoff_trend(cp),
    "category_performance": lambda c, cp: segments.segment_performance(cp, "category_code"),
    "brand_performance": lambda c, cp: segments.segment_performance(cp, "brand"),
    "category_quadrant": lambda c, cp: segments.category_quadrant(cp),
    "hourly_conversion": lambda c, cp: segments.hourly_conversion(cp),
    "weekend_vs_weekday": lambda c, cp: segments.weekend_vs_weekday(cp),
    "wow_core_metrics": lambda c, cp: trends.wow_core_metrics(cp),
    "wow_rolling_averages": lambda c, cp: trends.wow_rolling_averages(cp),
    "wow_by_category": lambda c, cp: trends.wow_by_category(cp),
    "cumulative_revenue": lambda c, cp: trends.cumulative_revenue(cp),
    "wow_cart_abandonment": lambda c, cp: trends.wow_cart_abandonment(cp),
    "revenue_by_price_tier": lambda c, cp: segments.revenue_by_price_tier(c),
    "category_efficiency": lambda c, cp: segments.segment_efficiency(cp, "category_code"),
    "brand_efficiency": lambda c, cp: segments.segment_efficiency(cp, "brand"),
    "high_value_users": lambda c, cp: users.high_value_users(cp),
    "revenue_concentration": lambda c, cp: users.revenue_concentration(cp),
    "final_summary_kpis": lambda c, cp: summaries.final_summary_kpis(c, cp),
}


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with one CSV file (header row) holding a small result, texts as they are."""
    as_it_is = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.coalesce(1).write.mode("overwrite").options(**as_it_is).csv(path)


def export_reports(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every report under ``out_dir``; returns (report, path, rows) per file."""
    c = stored(clean.clean_events(tables.event_log(spark, data_dir), ranges_of=clean.BY_USER), "clean-events")
    cp = clean.clean_priced(c)
    written = []
    for name, build in REPORTS.items():
        path = os.path.join(out_dir, name)
        write_csv(build(c, cp), path)
        written.append((name, path))
    listing = spark.createDataFrame(written, "report string, path string")
    counts = (
        spark.read.option("header", True)
        .csv(out_dir + "/*/*.csv")
        .select(F.regexp_extract(F.input_file_name(), r"/([^/]+)/[^/]+\.csv$", 1).alias("report"))
        .groupBy("report")
        .agg(F.count("*").alias("rows"))
    )
    return listing.join(counts, "report", "left").select(
        "report", "path", F.coalesce(F.col("rows"), F.lit(0)).alias("rows")
    )
