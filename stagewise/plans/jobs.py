"""Runnable jobs: each takes a session and the folder of input tables.

Every job reads the Parquet tables it needs from ``data_dir`` and returns
its result as a DataFrame; nothing is collected. Jobs over the clean table
build it from ``event_log`` in the same plan, so Catalyst prunes the scan
to the columns the report needs and pushes its filters into the scan.
Jobs that write tables (loads, the clean table, streams) write under the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stagewise.operators import (
    attribution,
    audiences,
    clean,
    confidence,
    funnel,
    level_shifts,
    outliers,
    paths,
    price_response as prices,
    profile,
    propensity,
    quality,
    recovery,
    related,
    retention,
    segments,
    sessions,
    trends,
    users,
)
from stagewise.operators.shoppers import clean_shoppers as _clean_shoppers
from stagewise.plans import summaries
from stagewise.plans.export import write_csv
from stagewise.plans.load_and_clean import load_and_clean
from stagewise.session import new_scratch_dir, stored
from stagewise.sources import tables, text_load


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.event_log(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str, texts: bool = False) -> DataFrame:
    """The clean rows; ``texts`` for jobs that read brands or categories."""
    return clean.clean_events(_raw(spark, data_dir), texts=texts)


def _cp(spark: SparkSession, data_dir: str, texts: bool = False) -> DataFrame:
    return clean.clean_priced(_clean(spark, data_dir, texts))


def _materialised_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table written once, for jobs that read it many times."""
    return stored(_clean(spark, data_dir, texts=True), "clean-events")


# --- loading -----------------------------------------------------------------


def stage_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_load.staging_count(tables.event_text(spark, data_dir))


def load_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict typed load; raises ``BadValueError`` when a value cannot be cast."""
    text = tables.event_text(spark, data_dir)
    return text_load.load_strict(text, new_scratch_dir(spark, "typed-events"))


def load_event_files_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    text = tables.event_text(spark, data_dir)
    run = new_scratch_dir(spark, "typed-load")
    return text_load.load_with_quarantine(
        text, os.path.join(run, "events"), os.path.join(run, "quarantine")
    )


def loaded_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_counts(
        {name: tables.read_table(spark, data_dir, name) for name in profile.LOADED_TABLES}
    )


def rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rows_by_month(_raw(spark, data_dir))


def event_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.event_type_profile(_raw(spark, data_dir))


def raw_funnel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.raw_funnel_profile(_raw(spark, data_dir))


# --- clean table and quality -------------------------------------------------


def clean_event_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table, write it (partitioned by week) and read it back."""
    path = new_scratch_dir(spark, "clean-events")
    clean.write_clean_table(_clean(spark, data_dir, texts=True), path)
    return clean.read_clean_table(spark, path)


def derived_date_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.derived_date_sample(_clean(spark, data_dir))


def derived_label_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.derived_label_sample(_clean(spark, data_dir, texts=True))


def null_audit_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_audit(_raw(spark, data_dir))


def null_audit_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls of the clean table as it was written."""
    return quality.null_audit(clean_event_view(spark, data_dir))


def null_category_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.nulls_by_event_type(_raw(spark, data_dir), "category_code", "null_category_rows")


def null_brand_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.nulls_by_event_type(_raw(spark, data_dir), "brand", "null_brand_rows")


def null_handling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_handling_summary(_raw(spark, data_dir))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_audit(_raw(spark, data_dir))


def duplicate_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_preview(_raw(spark, data_dir))


def dedup_row_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedup_row_delta(_raw(spark, data_dir))


def residual_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats in the clean table as it was written."""
    return quality.residual_duplicates(clean_event_view(spark, data_dir))


def dedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedup_summary(_raw(spark, data_dir))


def preprocessing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.preprocessing_impact(_raw(spark, data_dir), _clean(spark, data_dir, texts=True))


def clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _materialised_clean(spark, data_dir)
    return summaries.clean_summary(_raw(spark, data_dir), c, clean.clean_priced(c))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.dataset_overview(_raw(spark, data_dir), _materialised_clean(spark, data_dir))


# --- dates and prices --------------------------------------------------------


def date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.date_profile(_clean(spark, data_dir))


def spillover_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.spillover_count(_clean(spark, data_dir))


def week_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.week_distribution(_clean(spark, data_dir))


def boundary_day_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.boundary_day_check(_clean(spark, data_dir))


def date_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.date_summary(_clean(spark, data_dir))


def price_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.price_iqr_bounds(_clean(spark, data_dir))


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.outlier_counts(_materialised_clean(spark, data_dir))


def outlier_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.outlier_by_event_type(_materialised_clean(spark, data_dir))


def verify_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.verify_quality_flags(_clean(spark, data_dir))


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.outlier_summary(_materialised_clean(spark, data_dir))


def approx_price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.approx_price_fences(_clean(spark, data_dir))


def funnel_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.funnel_stage_summary(_clean(spark, data_dir))


def price_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.price_tier_distribution(_clean(spark, data_dir))


def weekly_funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.weekly_funnel_summary(_clean(spark, data_dir))


# --- funnel ------------------------------------------------------------------


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_conversion(_cp(spark, data_dir), "user_id")


def funnel_conversion_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_conversion(_cp(spark, data_dir), "user_session")


def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_summary(_cp(spark, data_dir))


def overall_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.overall_conversion(_clean(spark, data_dir))


def conversion_by_price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.conversion_by_price_tier(_cp(spark, data_dir))


def conversion_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.conversion_by_day(_cp(spark, data_dir))


def dropoff_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.dropoff_by_stage(_cp(spark, data_dir))


def cart_abandonment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.cart_abandonment_profile(_cp(spark, data_dir, texts=True))


def user_funnel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.user_funnel_flags(_cp(spark, data_dir, texts=True))


# --- segments ----------------------------------------------------------------


def dropoff_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.dropoff_by_category(_cp(spark, data_dir, texts=True))


def dropoff_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.dropoff_by_brand(_cp(spark, data_dir, texts=True))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_performance(_cp(spark, data_dir, texts=True), "category_code")


def brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_performance(_cp(spark, data_dir, texts=True), "brand")


def category_quadrant(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.category_quadrant(_cp(spark, data_dir, texts=True))


def hourly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.hourly_conversion(_cp(spark, data_dir))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.weekend_vs_weekday(_cp(spark, data_dir))


def revenue_by_price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.revenue_by_price_tier(_clean(spark, data_dir))


def category_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_efficiency(_cp(spark, data_dir, texts=True), "category_code")


def brand_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_efficiency(_cp(spark, data_dir, texts=True), "brand")


def category_brand_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.category_brand_conversion(_cp(spark, data_dir, texts=True))


def approx_weekly_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.approx_weekly_unique_users(_cp(spark, data_dir))


# --- trends ------------------------------------------------------------------


def weekly_dropoff_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.weekly_dropoff_trend(_cp(spark, data_dir))


def wow_core_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.wow_core_metrics(_cp(spark, data_dir))


def wow_rolling_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.wow_rolling_averages(_cp(spark, data_dir))


def wow_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.wow_by_category(_cp(spark, data_dir, texts=True))


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.cumulative_revenue(_cp(spark, data_dir))


def wow_cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.wow_cart_abandonment(_cp(spark, data_dir))


# --- buyers, attribution, summaries -----------------------------------------


def high_value_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.high_value_users(_cp(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.revenue_concentration(_cp(spark, data_dir))


def conversion_by_traffic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.conversion_by_traffic_source(
        _cp(spark, data_dir), tables.visits(spark, data_dir)
    )


def conversion_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.conversion_by_device(_cp(spark, data_dir), tables.visits(spark, data_dir))


def conversion_by_loyalty_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.conversion_by_loyalty_tier(
        _cp(spark, data_dir), tables.shoppers(spark, data_dir)
    )


def channel_roi_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.channel_roi_weekly(
        _cp(spark, data_dir), tables.visits(spark, data_dir), tables.channel_spend(spark, data_dir)
    )


def funnel_ordered_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.ordered_session_funnel(_cp(spark, data_dir))


def session_duration_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_duration_by_outcome(_cp(spark, data_dir), tables.visits(spark, data_dir))


def time_to_purchase_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.time_to_purchase_by_source(_cp(spark, data_dir), tables.visits(spark, data_dir))


def weekly_new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.weekly_new_vs_returning(_cp(spark, data_dir))


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.repeat_purchase_interval(_cp(spark, data_dir, texts=True))


def brand_repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.brand_repeat_purchase_rate(_cp(spark, data_dir, texts=True))


def clean_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_shoppers(tables.shoppers(spark, data_dir))


def kpi_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _materialised_clean(spark, data_dir)
    return summaries.kpi_tiles(c, clean.clean_priced(c))


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _materialised_clean(spark, data_dir)
    return summaries.revenue_summary(c, clean.clean_priced(c))


def opportunity_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _materialised_clean(spark, data_dir)
    return summaries.opportunity_sizes(clean.clean_priced(c))


def load_and_clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    text = tables.event_text(spark, data_dir)
    return load_and_clean(text, new_scratch_dir(spark, "load-and-clean"))

def final_summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the headline figures as a text file with a header row and read it back."""
    c = _materialised_clean(spark, data_dir)
    kpis = summaries.final_summary_kpis(c, clean.clean_priced(c))
    path = new_scratch_dir(spark, "final-summary-kpis")
    write_csv(kpis, path)
    return spark.read.schema(kpis.schema).option("header", True).csv(path)


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.multi_touch_attribution(_cp(spark, data_dir), tables.visits(spark, data_dir))


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.markov_attribution(stored(_cp(spark, data_dir), "clean-priced"), tables.visits(spark, data_dir))


def purchase_timing_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.purchase_timing_curves(_cp(spark, data_dir), tables.shoppers(spark, data_dir))


def audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summaries of all events, then answer every range from them."""
    path = new_scratch_dir(spark, "daily-audiences")
    audiences.write_daily_audiences(_cp(spark, data_dir), path)
    return audiences.audience_reach(audiences.read_daily_audiences(spark, path))


def cart_recovery_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return recovery.cart_recovery_list(_clean(spark, data_dir, texts=True), tables.shoppers(spark, data_dir))


def long_session_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the visits with their length flag and report what long ones hold."""
    flagged = stored(sessions.flag_long_visits(tables.visits(spark, data_dir)), "flagged-visits")
    return sessions.long_session_impact(_clean(spark, data_dir), flagged)


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return related.related_products(_clean(spark, data_dir))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return propensity.purchase_propensity(_cp(spark, data_dir))


def segment_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return confidence.segment_confidence(_cp(spark, data_dir, texts=True))


def frequent_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.frequent_session_paths(_clean(spark, data_dir, texts=True))


def price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_response(_cp(spark, data_dir, texts=True))


def revenue_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_shifts.revenue_level_shifts(_cp(spark, data_dir, texts=True))
