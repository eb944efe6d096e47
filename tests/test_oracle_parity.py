"""Every report with a fixed result equals its SQL statement run by DuckDB."""

from __future__ import annotations

import os

import pytest
from oracle import duck, same_rows

from stagewise.operators import (
    clean,
    price_response,
    segments,
    sessions,
    shoppers,
    users,
)
from stagewise.plans import jobs


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


SEGMENT_CASES = {
    "dropoff_by_category": (
        lambda cp, n: segments.dropoff_by_category(cp, n),
        lambda n: segments.dropoff_by_category_sql(n),
    ),
    "dropoff_by_brand": (
        lambda cp, n: segments.dropoff_by_brand(cp, n),
        lambda n: segments.dropoff_by_brand_sql(n),
    ),
    "category_performance": (
        lambda cp, n: segments.segment_performance(cp, "category_code", n),
        lambda n: segments.segment_performance_sql("category_code", n),
    ),
    "brand_performance": (
        lambda cp, n: segments.segment_performance(cp, "brand", n),
        lambda n: segments.segment_performance_sql("brand", n),
    ),
    "category_quadrant": (
        lambda cp, n: segments.category_quadrant(cp, n),
        lambda n: segments.category_quadrant_sql(n),
    ),
    "category_efficiency": (
        lambda cp, n: segments.segment_efficiency(cp, "category_code", n),
        lambda n: segments.segment_efficiency_sql("category_code", n),
    ),
    "brand_efficiency": (
        lambda cp, n: segments.segment_efficiency(cp, "brand", n),
        lambda n: segments.segment_efficiency_sql("brand", n),
    ),
}


@pytest.mark.parametrize("min_viewers", [1, 40])
@pytest.mark.parametrize("name", sorted(SEGMENT_CASES))
def test_segment_reports_at_lower_thresholds(spark, sf001, duck_sf001, name, min_viewers):
    """The viewer threshold keeps no segment at this scale, so lower it on both sides."""
    build, sql = SEGMENT_CASES[name]
    cp = clean.clean_priced(clean.clean_events(jobs._raw(spark, sf001)))
    got = build(cp, min_viewers).collect()
    want = duck_sf001.execute(sql(min_viewers)).fetchall()
    assert len(got) > 0
    ok, msg = same_rows(got, want, ordered=True)
    assert ok, msg


THRESHOLD_SQL = {
    "dropoff_by_category": (jobs.dropoff_by_category, segments.DROPOFF_BY_CATEGORY_SQL),
    "dropoff_by_brand": (jobs.dropoff_by_brand, segments.DROPOFF_BY_BRAND_SQL),
    "category_performance": (jobs.category_performance, segments.CATEGORY_PERFORMANCE_SQL),
    "brand_performance": (jobs.brand_performance, segments.BRAND_PERFORMANCE_SQL),
    "category_quadrant": (jobs.category_quadrant, segments.CATEGORY_QUADRANT_SQL),
    "category_efficiency": (jobs.category_efficiency, segments.CATEGORY_EFFICIENCY_SQL),
    "brand_efficiency": (jobs.brand_efficiency, segments.BRAND_EFFICIENCY_SQL),
}


@pytest.fixture(scope="module")
def duck_sf01(data_root):
    return duck(os.path.join(data_root, "sf0.1"))


@pytest.mark.parametrize("name", sorted(THRESHOLD_SQL))
def test_threshold_reports_on_sf01(spark, data_root, duck_sf01, name):
    """At sf0.1 segments pass the 1000-viewer threshold; results compared in order."""
    job, sql = THRESHOLD_SQL[name]
    got = job(spark, os.path.join(data_root, "sf0.1")).collect()
    assert len(got) > 0
    ok, msg = same_rows(got, duck_sf01.execute(sql).fetchall(), ordered=True)
    assert ok, msg
