"""Cases with known answers: merges that were stopped, weeks that empty, best brands, plans.

All events here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stagewise import session
from stagewise.operators import attribution, clean, deliveries, outliers, profile, segments
from stagewise.operators.shoppers import clean_shoppers
from stagewise.plans import export, summaries
from stagewise.schema import EVENT_SCHEMA
from stagewise.streaming import jobs, merge


def event(day, user, price="10.00", kind="view", brand="b", second=0):
    time = dt.datetime(2019, 10, day, 12, 0, second)
    row = {
        "event_time": time, "event_type": kind, "product_id": 1, "category_id": 1,
        "category_code": "c", "brand": brand, "price": price and Decimal(price),
        "user_id": user, "user_session": f"s{user}",
    }
    return tuple(row[name] for name in EVENT_SCHEMA.names)


def table(spark, *rows):
    return spark.createDataFrame(list(rows), EVENT_SCHEMA)


def test_a_merge_stopped_after_a_day_was_deleted_is_completed(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "clean")
    first, second = [event(1, 1), event(2, 2)], [event(1, 3)]
    merge.merge_into_clean(table(spark, *first), path)
    with monkeypatch.context() as stopped:
        stopped.setattr(merge, "publish_pending", lambda *_: None)
        merge.merge_into_clean(table(spark, *second), path)
    shutil.rmtree(os.path.join(path, "event_date=2019-10-01"))  # as a stopped overwrite leaves it
    merge.merge_into_clean(table(spark, *second), path)
    expected = clean.clean_events(table(spark, *first, *second))
    assert sorted(map(str, merge.read_merged(spark, path).collect())) == sorted(map(str, expected.collect()))


def test_a_finished_merge_leaves_nothing_aside(spark, scratch):
    path, aside = os.path.join(scratch, "clean"), session.scratch_root(spark).removeprefix("file:")
    before = {name for name in os.listdir(aside) if name.startswith("merged-days")}
    for user in range(3):
        merge.merge_into_clean(table(spark, event(1, user)), path)
    assert merge.read_merged(spark, path).count() == 3
    assert {name for name in os.listdir(aside) if name.startswith("merged-days")} == before


def test_tiers_count_all_their_users_and_purchases_without_one(spark):
    rows = [event(1, 1, "20.00", "purchase"), event(1, None, "30.00", "purchase"), event(2, 2, "20.00", "cart")]
    rows += [event(3, 3, "100.00"), event(3, 4, "100.00"), event(4, 1, "0.00"), event(5, 1, "900.00", "purchase")]
    all_events = clean.clean_events(table(spark, *rows))
    found = {r[0]: tuple(float(x) if x is not None else None for x in r[1:]) for r in segments.revenue_by_price_tier(all_events).collect()}
    assert found == {
        "Budget (0-50)": (2, 1, 50.0, 25.0, 5.26, 25.0),
        "Mid-range (50-200)": (0, 0, 0.0, None, 0.0, 0.0),
        "High-value (798+)": (1, 1, 900.0, 900.0, 94.74, 900.0),
    }
    by_metric = {r.metric: r.value for r in summaries.revenue_summary(all_events, clean.clean_priced(all_events)).collect()}
    assert by_metric["Revenue incl. high-value tier"] == "950.00"
    assert by_metric["High-value tier share"] == "94.74"


def test_texts_come_back_from_csv_files_as_they_are(spark, scratch):
    brands = ["samsung ", " samsung", "samsung", 'a "b", c', "é\t"]
    written = spark.createDataFrame([(b,) for b in brands], "brand string")
    export.write_csv(written, f"{scratch}/brands")
    as_it_is = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": "\\"}
    assert sorted(r.brand for r in spark.read.options(**as_it_is).csv(f"{scratch}/brands").collect()) == sorted(brands)


def test_credit_of_a_very_busy_user(spark):
    """A sum for each session over all later ones would take minutes here."""
    sessions = spark.range(60_000).selectExpr(
        "timestamp_seconds(1570000000 + id * 60) event_time", "if(id % 2 = 0, 'view', 'purchase') event_type",
        "cast(2 as decimal(10, 2)) price", "7L user_id", "concat('s', id) user_session",
    )
    visits = sessions.selectExpr("user_session", "if(user_session = 's0', 'email', 'social') traffic_source")
    found = {r[0]: tuple(r)[1:] for r in attribution.multi_touch_attribution(sessions, visits).collect()}
    first, last, even, touched = found["email"]
    assert (first, last, touched) == (60_000, 0, 30_000) and 0 < even < 20
    assert found["social"][1] == 60_000


@pytest.fixture(scope="module")
def few_events(spark):
    """Eight rows: a repeat, one without a session, a zero price and an outlier among them."""
    rows = [event(1, 1), event(1, 1), event(1, 2, "20.00"), event(1, 3, "30.00"), event(1, 4, "40.00")]
    rows += [event(2, 1, "0.00"), event(2, 2, "900.00"), (*event(3, 5)[:-1], None)]
    return table(spark, *rows)


def test_cleaning_is_summed_up(few_events):
    cleaned = clean.clean_events(few_events)
    found = summaries.clean_summary(few_events, cleaned, clean.clean_priced(cleaned)).collect()
    assert {r.action: (int(r.rows), r.type) for r in found} == {
        "Raw rows loaded": (8, "input"),
        "Rows without session dropped": (1, "removed"),
        "Repeated rows removed": (1, "removed"),
        "Rows in clean table": (6, "output"),
        "Clean-priced rows for reports": (4, "output"),
    }
    overview = {r.metric: r.value for r in summaries.dataset_overview(few_events, cleaned).collect()}
    assert overview == {
        "Raw rows": "8", "Clean rows": "6", "Null category_code": "0", "Null brand": "0", "Null user_session": "1",
        "Repeated rows": "1", "Price outliers": "1", "Zero prices": "1", "Distinct users": "4", "Distinct products": "1",
        "Date range": "2019-10-01 12:00:00 to 2019-10-02 12:00:00",
    }


def test_price_fences_are_summed_up(few_events):
    cleaned = clean.clean_events(few_events)
    assert {r.metric: float(r.value) for r in outliers.outlier_summary(cleaned).collect()} == {
        "IQR upper fence": 70, "Outlier rows flagged": 1, "Zero-price rows flagged": 1, "Clean-price rows": 4,
    }
    assert tuple(outliers.approx_price_fences(cleaned).first()) == (20, 40, 20, -10, 70)


def test_tiles_and_weekly_users_of_known_events(spark):
    rows = [event(1, u) for u in range(1000)] + [event(2, u, kind="cart") for u in range(10)]
    rows += [event(3, u, "20.00", "purchase") for u in range(4)] + [event(3, 5, "300.00", "purchase")]
    cleaned = clean.clean_events(table(spark, *rows))
    cp = clean.clean_priced(cleaned)
    assert {r.kpi: r.value for r in summaries.kpi_tiles(cleaned, cp).collect()} == {
        "Overall conversion": "0.50%",
        "Biggest drop": "Repeat buy 100.00%",
        "Total revenue": "380.00",
        "Best category": "c 0.50%",
        "Peak-week share": "100.00%",
    }
    [week] = segments.approx_weekly_unique_users(cp).collect()
    assert week.exact_events == 1015 and abs(week.approx_users - 1000) < 50


def test_exported_files_hold_the_reports(spark, odd, scratch):
    listed = {r.report: r.rows for r in export.export_reports(spark, odd, f"{scratch}/reports").collect()}
    assert set(listed) == set(export.REPORTS)
    cp = clean.clean_priced(clean.clean_events(spark.read.parquet(f"{odd}/event_log.parquet")))
    for name in ("funnel_conversion", "wow_core_metrics"):
        report = export.REPORTS[name](None, cp)
        written = spark.read.option("header", True).csv(f"{scratch}/reports/{name}")
        texts = report.select([F.col(c).cast("string") for c in report.columns])
        assert written.columns == report.columns and listed[name] == texts.count()
        assert sorted(map(str, written.collect())) == sorted(map(str, texts.collect()))


def test_a_week_that_becomes_empty_leaves_the_weekly_funnel(spark, scratch):
    path, weekly = os.path.join(scratch, "clean"), os.path.join(scratch, "weekly")
    assert jobs.read_weeks(spark, weekly).count() == 0
    for price in ("10.00", "0.00"):  # the repeat at price 0 replaces the event
        batch = table(spark, event(1, 1, price))
        merge.merge_into_clean(batch, path)
        jobs.refresh_weeks(batch, path, weekly)
        assert jobs.read_weeks(spark, weekly).count() == (price != "0.00")


def test_the_best_brand_needs_viewers(spark):
    rows = [event(1, 0, brand="tiny"), event(1, 0, "500.00", "purchase", "tiny")]
    rows += [event(1, u, brand="large") for u in range(1, 1101)]
    rows += [event(1, u, "20.00", "purchase", "large") for u in range(1, 11)]
    cp = clean.clean_priced(clean.clean_events(table(spark, *rows)))
    assert [r.brand for r in segments.segment_efficiency(cp, "brand").collect()] == ["large"]
    by_metric = {r.metric: r.value for r in summaries.revenue_summary(cp, cp).collect()}
    assert by_metric["Most efficient brand"] == "large"
    assert {r.priority: r.opportunity for r in summaries.opportunity_sizes(cp).collect()}[3] == "large"


def test_headline_figures_name_their_subjects(spark):
    rows = [event(1, u) for u in range(1000)] + [event(2, u, kind="cart") for u in range(10)]
    rows += [event(3, u, "20.00", "purchase") for u in range(4)] + [event(3, 5, "300.00", "purchase")]
    all_events = clean.clean_events(table(spark, *rows))
    found = summaries.final_summary_kpis(all_events, clean.clean_priced(all_events)).collect()
    assert {r.kpi: (r.subject, r.value and float(r.value), r.users) for r in found} == {
        "Overall conversion rate": (None, 0.5, 1000),
        "Biggest drop-off stage": ("Repeat buy", 100.0, 5),
        "View to cart drop-off": ("Cart", 99.0, 990),
        "Cart abandonment rate": (None, 50.0, 5),
        "Total revenue": (None, 380.0, None),
        "Peak week revenue share": ("2019-09-30", 100.0, None),
        "Best converting category": ("c", 0.5, 1000),
        "Best converting day": ("Thursday", 100.0, 5),
        "Top 10% users revenue share": (None, 78.95, 1),
        "Most efficient brand": ("b", 0.38, 1000),
        "Most efficient category": ("c", 0.38, 1000),
        "Premium tier revenue share": (None, 78.95, 1),
        "Total unique users": (None, None, 1000),
    }


def test_event_type_profile_counts_without_multiplying_rows(spark):
    raw = table(spark, event(1, 1), event(1, 1, second=1), event(1, 2), event(1, 2, kind="cart"))
    profiled = profile.event_type_profile(raw)
    assert "Expand" not in profiled._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r)[:4] for r in profiled.collect()] == [("view", 3, 2, 1), ("cart", 1, 1, 1)]


def test_padded_signup_dates_are_refused(spark):
    rows = [(1, " 2019-10-01", "de"), (2, "2019-10-01", "de")]
    shoppers = spark.createDataFrame(rows, "user_id long, signup_date string, country string")
    shoppers = shoppers.selectExpr("*", "'a' age_group", "'f' gender", "'gold' loyalty_tier")
    assert {r.user_id: r.signup_date for r in clean_shoppers(shoppers).collect()} == {
        1: None,
        2: dt.date(2019, 10, 1),
    }


def test_the_clean_table_has_few_files(spark, scratch, sf001):
    raw = spark.read.parquet(f"{sf001}/event_log.parquet")
    clean.write_clean_table(clean.clean_events(raw), f"{scratch}/clean")
    files = spark.read.parquet(f"{scratch}/clean").inputFiles()
    weeks = {os.path.dirname(f) for f in files}
    assert len(files) <= len(weeks) + 4


def test_clean_rows_move_once_and_are_not_sorted_before(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/event_log.parquet")
    planned = clean.clean_events(raw)._jdf.queryExecution().executedPlan().toString().split("\n")
    moves = [i for i, step in enumerate(planned) if "Exchange" in step]
    assert len(moves) == 1
    assert not any("Sort" in step for step in planned[moves[0] :])


def test_a_merge_keeps_no_uncompressed_copy_of_its_rows(spark, scratch):
    path, aside = os.path.join(scratch, "clean"), session.scratch_root(spark).removeprefix("file:")
    copies = lambda: {name for name in os.listdir(aside) if name.startswith("rdd-")}
    merge.merge_into_clean(table(spark, event(1, 1)), path)
    before = copies()
    merge.merge_into_clean(table(spark, event(1, 2)), path)
    assert copies() == before and merge.read_merged(spark, path).count() == 2


def test_deliveries_are_compared_without_sorting_before_the_move(spark, scratch):
    old, new = (os.path.join(scratch, name) for name in ("old", "new"))
    deliveries.write_delivery(table(spark, event(1, 1), event(2, 2)), old)
    deliveries.write_delivery(table(spark, event(1, 1), event(2, 2, price="11.00")), new)
    found = deliveries.delivery_difference(spark, old, new)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan[plan.index("Exchange") :]
    assert [(r.change, r.user_id, r.changed_columns) for r in found.collect()] == [("changed", 2, "price")]
