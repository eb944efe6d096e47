"""Headline summaries built from the other reports.

Each summary joins a few one-row results (broadcast cross joins of single
rows) and turns them into labelled rows with ``inline``; values are shown
as text so that counts, money and dates share one column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.functions.numeric import div_round, pct
from stagewise.operators import funnel, quality, segments, trends, users


def _rows(base: DataFrame, rows: list[tuple], names: list[str]) -> DataFrame:
    structs = []
    for row in rows:
        fields = []
        for name, value in zip(names, row):
            col = value if isinstance(value, Column) else F.lit(value)
            fields.append(col.cast("string").alias(name) if name == "value" else col.alias(name))
        structs.append(F.struct(*fields))
    return base.select(F.inline(F.array(*structs)))


def _num(c: str) -> Column:
    return F.format_number(F.col(c).cast("double"), 0)


def clean_summary(raw: DataFrame, clean: DataFrame, cp: DataFrame) -> DataFrame:
    """The cleaning run as five labelled row counts."""
    r = raw.agg(
        F.count("*").alias("raw_rows"),
        F.count_if(F.col("user_session").isNull()).alias("no_session"),
    )
    c = clean.agg(F.count("*").alias("clean_rows"))
    p = cp.agg(F.count("*").alias("cp_rows"))
    base = r.crossJoin(c).crossJoin(p)
    removed = F.col("raw_rows") - F.col("no_session") - F.col("clean_rows")
    rows = [
        ("Raw rows loaded", F.col("raw_rows"), "input"),
        ("Rows without session dropped", F.col("no_session"), "removed"),
        ("Repeated rows removed", removed, "removed"),
        ("Rows in clean table", F.col("clean_rows"), "output"),
        ("Clean-priced rows for reports", F.col("cp_rows"), "output"),
    ]
    return _rows(base, rows, ["action", "rows", "type"])


def dataset_overview(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows, nulls, repeats, outliers, date range and distinct counts."""
    r = raw.agg(
        F.count("*").alias("raw_rows"),
        F.count_if(F.col("category_code").isNull()).alias("null_category"),
        F.count_if(F.col("brand").isNull()).alias("null_brand"),
        F.count_if(F.col("user_session").isNull()).alias("null_session"),
    )
    dupes = quality.dedup_row_delta(raw).select("rows_removed")
    c = clean.agg(
        F.count("*").alias("clean_rows"),
        F.count_if(F.col("is_price_outlier")).alias("outliers"),
        F.count_if(F.col("is_zero_price")).alias("zero_price"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    users_ = clean.select("user_id").distinct().agg(F.count("user_id").alias("users"))
    products = clean.select("product_id").distinct().agg(F.count("product_id").alias("products"))
    base = r.crossJoin(dupes).crossJoin(c).crossJoin(users_).crossJoin(products)
    rows = [
        ("Raw rows", _num("raw_rows"), "Events loaded from the source"),
        ("Clean rows", _num("clean_rows"), "After null handling and repeat removal"),
        ("Null category_code", _num("null_category"), "Filled with a label"),
        ("Null brand", _num("null_brand"), "Filled with a label"),
        ("Null user_session", _num("null_session"), "Dropped as untrackable"),
        ("Repeated rows", _num("rows_removed"), "Removed on the event key"),
        ("Price outliers", _num("outliers"), "Flagged above the price fence"),
        ("Zero prices", _num("zero_price"), "Flagged, kept"),
        (
            "Date range",
            F.concat_ws(" to ", F.col("first_event").cast("string"), F.col("last_event").cast("string")),
            "UTC",
        ),
        ("Distinct users", _num("users"), "In the clean table"),
        ("Distinct products", _num("products"), "In the clean table"),
    ]
    return _rows(base, rows, ["metric", "value", "context"])


def _best_converting_category(cp: DataFrame) -> DataFrame:
    """The category with the highest conversion of its viewers, of equals the first by name."""
    rates = segments.dim_funnel(cp, "category_code").select(
        "category_code", "viewers", pct("purchasers", "viewers").alias("overall_conversion_pct")
    )
    return rates.orderBy(F.desc_nulls_last("overall_conversion_pct"), "category_code").limit(1)


def final_summary_kpis(clean: DataFrame, cp: DataFrame) -> DataFrame:
    """Thirteen headline figures: ``kpi``, its ``subject``, ``value`` and the ``users`` behind it.

    Of equal subjects the first by name is named. A figure whose report has no
    row keeps its line, with nulls.
    """
    stages = funnel.funnel_conversion(cp)
    weeks = trends.cumulative_revenue(cp)
    tiers = segments.revenue_by_price_tier(clean)
    distinct_users = clean.select("user_id").distinct().agg(F.count("user_id").alias("users"))

    def top(df: DataFrame, by: str, subject: str) -> DataFrame:
        return df.orderBy(F.desc_nulls_last(by), subject).limit(1)

    drops = top(stages, "dropoff_rate_pct", "stage_name")
    to_cart = stages.filter("stage = 'Stage 4'")
    abandoned = stages.filter("stage = 'Stage 5'")
    total = weeks.agg(F.sum("weekly_revenue").alias("revenue"))
    day = top(funnel.conversion_by_day(cp), "purchase_rate_pct", "day_name")
    best_buyers = users.high_value_users(cp).filter(F.col("user_segment") == users.SEGMENTS["top"])
    brand = segments.segment_efficiency(cp, "brand", top=1)
    category = segments.segment_efficiency(cp, "category_code", top=1)
    premium = tiers.filter(F.col("price_tier").startswith("Premium"))
    # KPI, the row it is read from, and the columns of subject, value and users.
    figures = [
        ("Overall conversion rate", funnel.overall_conversion(clean), None, "overall_conversion_pct", "total_users"),
        ("Biggest drop-off stage", drops, "stage_name", "dropoff_rate_pct", "dropoff_users"),
        ("View to cart drop-off", to_cart, "stage_name", "dropoff_rate_pct", "dropoff_users"),
        ("Cart abandonment rate", abandoned, None, "conversion_rate_pct", "users"),
        ("Total revenue", total, None, "revenue", None),
        ("Peak week revenue share", top(weeks, "weekly_revenue", "event_week"), "event_week", "pct_of_total_revenue", None),
        ("Best converting category", _best_converting_category(cp), "category_code", "overall_conversion_pct", "viewers"),
        ("Best converting day", day, "day_name", "purchase_rate_pct", "purchasers"),
        ("Top 10% users revenue share", best_buyers, None, "pct_of_revenue", "users"),
        ("Most efficient brand", brand, "brand", "revenue_per_viewer", "viewers"),
        ("Most efficient category", category, "category_code", "revenue_per_viewer", "viewers"),
        ("Premium tier revenue share", premium, None, "pct_of_total_revenue", "unique_buyers"),
        ("Total unique users", distinct_users, None, None, "users"),
    ]

    def column(name: str | None, kind: str) -> Column:
        return (F.col(name) if name else F.lit(None)).cast(kind)

    rows = [
        row.select(
            F.lit(kpi).alias("kpi"),
            column(subject, "string").alias("subject"),
            column(value, "decimal(18,2)").alias("value"),
            column(count, "bigint").alias("users"),
        )
        for kpi, row, subject, value, count in figures
    ]
    names = clean.sparkSession.createDataFrame([(kpi,) for kpi, *_ in figures], "kpi string")
    return names.join(reduce(DataFrame.unionByName, rows), "kpi", "left")


def kpi_tiles(clean: DataFrame, cp: DataFrame) -> DataFrame:
    """Five headline KPIs."""
    overall = funnel.overall_conversion(clean).select("overall_conversion_pct")
    stages = funnel.funnel_conversion(cp).filter(F.col("dropoff_rate_pct").isNotNull())
    drop = stages.agg(
        F.max_by(F.col("stage_name"), F.col("dropoff_rate_pct")).alias("drop_stage"),
        F.max("dropoff_rate_pct").alias("drop_pct"),
    )
    revenue = cp.filter(F.col("event_type") == "purchase").agg(
        F.sum("price").alias("revenue")
    )
    best = _best_converting_category(cp).agg(
        F.max("category_code").alias("best_category"), F.max("overall_conversion_pct").alias("best_pct")
    )
    weekly = trends.cumulative_revenue(cp).agg(
        F.max("pct_of_total_revenue").alias("peak_share")
    )
    base = overall.crossJoin(drop).crossJoin(revenue).crossJoin(best).crossJoin(weekly)
    rows = [
        ("Overall conversion", F.concat(F.col("overall_conversion_pct").cast("string"), F.lit("%")),
         "Viewers who purchased"),
        ("Biggest drop", F.concat_ws(" ", F.col("drop_stage"), F.concat(F.col("drop_pct").cast("string"), F.lit("%"))),
         "Funnel stage with the highest drop-off rate"),
        ("Total revenue", F.format_number(F.col("revenue").cast("double"), 2),
         "Clean-priced purchase revenue"),
        ("Best category", F.concat("best_category", F.lit(" "), F.col("best_pct").cast("string"), F.lit("%")),
         "Category that converts most of its viewers"),
        ("Peak-week share", F.concat(F.col("peak_share").cast("string"), F.lit("%")),
         "Largest single-week share of revenue"),
    ]
    return _rows(base, rows, ["kpi", "value", "definition"])


def revenue_summary(clean: DataFrame, cp: DataFrame) -> DataFrame:
    """Revenue headlines from the weekly, tier, efficiency and value reports."""
    weekly = trends.wow_core_metrics(cp)
    w = weekly.agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.max_by("event_week", "total_revenue").alias("peak_week"),
        F.max("total_revenue").alias("peak_revenue"),
    )
    tiers = segments.revenue_by_price_tier(clean)
    t = tiers.agg(
        F.sum("total_revenue").alias("all_tier_revenue"),
        F.max(F.when(F.col("price_tier") == "High-value (798+)", F.col("pct_of_total_revenue"))).alias(
            "high_tier_pct"
        ),
        F.max(F.when(F.col("price_tier").startswith("Premium"), F.col("pct_of_total_revenue"))).alias(
            "premium_tier_pct"
        ),
    )
    category = segments.segment_efficiency(cp, "category_code", top=1).agg(
        F.max("category_code").alias("top_category"), F.max("revenue_per_viewer").alias("category_rpv")
    )
    brands = segments.segment_efficiency(cp, "brand").agg(
        F.min_by("brand", F.struct("efficiency_rank", "brand")).alias("top_brand")
    )
    segs = users.high_value_users(cp)
    s = segs.agg(
        F.max(F.when(F.col("user_segment").startswith("Top 10%"), F.col("pct_of_revenue"))).alias(
            "top10_pct"
        )
    )
    avg_order = cp.filter(F.col("event_type") == "purchase").agg(
        div_round(F.sum("price"), F.count("*"), 2).alias("avg_order")
    )
    base = w.crossJoin(t).crossJoin(brands).crossJoin(category).crossJoin(s).crossJoin(avg_order)
    rows = [
        ("Clean-priced revenue", F.format_number(F.col("total_revenue").cast("double"), 2),
         "Purchases with 0 < price <= fence"),
        ("Revenue incl. high-value tier", F.format_number(F.col("all_tier_revenue").cast("double"), 2),
         "All positive-price purchases"),
        ("Peak week", F.col("peak_week").cast("string"), "Week with the most revenue"),
        ("Peak week revenue", F.format_number(F.col("peak_revenue").cast("double"), 2), "Revenue of that week"),
        ("High-value tier share", F.col("high_tier_pct").cast("string"), "Percent of all-tier revenue"),
        ("Premium tier share", F.col("premium_tier_pct").cast("string"), "Percent of all-tier revenue"),
        ("Most efficient brand", F.col("top_brand"), "Highest revenue per viewer"),
        ("Most efficient category", F.col("top_category"), "Highest revenue per viewer"),
        ("Revenue per viewer of that category", F.col("category_rpv").cast("string"), "Revenue / viewers"),
        ("Top 10% buyers share", F.col("top10_pct").cast("string"), "Percent of clean revenue"),
        ("Average order value", F.col("avg_order").cast("string"), "Revenue per purchase row"),
    ]
    return _rows(base, rows, ["metric", "value", "context"])


def opportunity_sizes(cp: DataFrame) -> DataFrame:
    """Prioritised recommendations with sized opportunities."""
    ab = funnel.cart_abandonment_profile(cp)
    a = ab.agg(
        F.max(F.when(F.col("user_segment") == "Abandoned", F.col("users"))).alias("abandoners"),
        F.max(F.when(F.col("user_segment") == "Abandoned", F.col("avg_cart_price"))).alias("cart_price"),
    )
    days = funnel.conversion_by_day(cp)
    d = days.agg(
        F.max_by("day_name", "purchase_rate_pct").alias("best_day"),
        F.max("purchase_rate_pct").alias("best_rate"),
        F.min_by("day_name", "purchase_rate_pct").alias("worst_day"),
        F.min("purchase_rate_pct").alias("worst_rate"),
    )
    brands = segments.segment_efficiency(cp, "brand").agg(
        F.min_by("brand", F.struct("efficiency_rank", "brand")).alias("top_brand")
    )
    vals = users.high_value_users(cp).agg(
        F.max(F.when(F.col("user_segment").startswith("Top 10%"), F.col("pct_of_revenue"))).alias(
            "top10_pct"
        ),
        F.max(F.when(F.col("user_segment").startswith("Top 10%"), F.col("total_spend"))).alias(
            "top10_spend"
        ),
    )
    gap = funnel.funnel_conversion(cp).filter("stage = 'Stage 4'").select(
        F.col("dropoff_users").alias("lost_viewers"), F.col("dropoff_rate_pct").alias("lost_pct")
    )
    base = a.crossJoin(d).crossJoin(brands).crossJoin(vals).crossJoin(gap)
    recovered = (F.col("abandoners") * F.col("cart_price")).cast("decimal(18,2)")
    rows = [
        (1, "Win back abandoned carts",
         F.concat_ws(" ", F.col("abandoners").cast("string"), F.lit("carting users never bought")),
         F.format_number(recovered.cast("double"), 2)),
        (2, "Shift promotions to the strongest weekday",
         F.concat_ws(" ", F.col("best_day"), F.lit("converts at"), F.col("best_rate").cast("string"),
                     F.lit("% against"), F.col("worst_day"), F.col("worst_rate").cast("string"), F.lit("%")),
         (F.col("best_rate") - F.col("worst_rate")).cast("string")),
        (3, "Feature the most efficient brand",
         F.concat_ws(" ", F.col("top_brand"), F.lit("earns the most revenue per viewer")),
         F.col("top_brand")),
        (4, "Protect the top 10% of buyers",
         F.concat_ws(" ", F.lit("They hold"), F.col("top10_pct").cast("string"), F.lit("% of revenue")),
         F.format_number(F.col("top10_spend").cast("double"), 2)),
        (5, "Close the gap between view and cart",
         F.concat(F.col("lost_pct").cast("string"), F.lit("% of viewers never cart a product")),
         F.concat_ws(" ", F.col("lost_viewers").cast("string"), F.lit("users"))),
    ]
    return _rows(base, rows, ["priority", "recommendation", "rationale", "opportunity"]).withColumn(
        "priority", F.col("priority").cast("int")
    )

