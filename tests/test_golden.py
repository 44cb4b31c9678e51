"""Hand-derived results of the marts and questions on the golden rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from roost.functions.measures import round_percent
from roost.plans import host_history, marts, star
from tests.golden import  golden_lgas, golden_silver, golden_suburbs


@pytest.fixture(scope="module")
def silver_rows(spark):
    return golden_silver(spark)


@pytest.fixture(scope="module")
def enriched(spark, silver_rows):
    s = silver_rows
    return star.fact_with_current_host(s, star.snapshot_hosts(s), star.snapshot_properties(s))


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_listing_neighbourhood_mart(enriched):
    rows = by_key(marts.mart_listing_neighbourhood(enriched), "month_year")
    jan, feb = rows["2021-01"], rows["2021-02"]
    assert jan["active_listings_rate"] == 66.67 and feb["active_listings_rate"] == 100.0
    assert (float(jan["min_price"]), float(jan["max_price"]), jan["median_price"], jan["avg_price"]) == (100, 200, 150, 150)
    assert (float(feb["min_price"]), float(feb["max_price"]), feb["median_price"], feb["avg_price"]) == (60, 200, 100, 120)
    assert jan["distinct_hosts"] == 2 and jan["superhost_rate"] == 50.0 and feb["superhost_rate"] == 50.0
    assert jan["avg_review_score"] == 45 and feb["avg_review_score"] == 90
    assert jan["pct_change_active_listings"] is None and feb["pct_change_active_listings"] == 0.0
    assert feb["pct_change_inactive_listings"] == -100.0
    assert jan["total_stays"] == 60 and feb["total_stays"] == 35
    assert jan["avg_estimated_revenue_per_active_listing"] == 2500
    assert feb["avg_estimated_revenue_per_active_listing"] == pytest.approx(2300 / 3)


def test_listing_neighbourhood_mart_fixed_changes(enriched):
    rows = by_key(marts.mart_listing_neighbourhood_fixed(enriched), "month_year")
    assert rows["2021-02"]["pct_change_active_listings"] == 50.0


def test_property_type_mart(enriched):
    rows = {r["month_start"].month: r for r in marts.mart_property_type(enriched).collect()}
    jan, feb = rows[1], rows[2]
    assert jan["active_listing_rate"] == pytest.approx(200 / 3) and feb["active_listing_rate"] == 100.0
    assert jan["distinct_hosts"] == 1 and feb["distinct_hosts"] == 2
    assert jan["superhost_rate"] == 100.0 and feb["superhost_rate"] == 100.0
    assert feb["pct_change_active"] == 50.0 and feb["pct_change_inactive"] == -100.0
    assert jan["total_stays"] == 30 and feb["total_stays"] == 35
    assert jan["avg_estimated_revenue_per_active_listing"] == 2500


def test_host_neighbourhood_marts(spark, enriched):
    base = {(r[0], r[1]): tuple(r[2:]) for r in marts.mart_host_neighbourhood(enriched, golden_lgas(spark)).collect()}
    assert base == {
        ("Alpha", "2021-01"): (1, 2500.0, 5000.0),
        ("Alpha", "2021-02"): (1, 250.0, 500.0),
        (None, "2021-01"): (1, 0.0, 0.0),
        (None, "2021-02"): (1, 1800.0, 1800.0),
    }
    fixed = marts.mart_host_neighbourhood_fixed(enriched, golden_lgas(spark), golden_suburbs(spark)).collect()
    got = {(r[0], r[1]): tuple(r[2:]) for r in fixed}
    assert got[("Alpha", "2021-01")] == (2, 2500.0, 2500.0)
    assert got[("Alpha", "2021-02")][0] == 2 and got[("Alpha", "2021-02")][2] == 1150.0
    assert got[("Alpha", "2021-02")][1] == pytest.approx(2300 / 3)


def test_host_dimension_ranges(silver_rows):
    dim = star.dim_host(star.snapshot_hosts(silver_rows)).collect()
    assert len(dim) == 6
    host10 = [r for r in dim if r["host_id"] == 10]
    assert len(host10) == 4
    assert sum(1 for r in host10 if r["effective_from"] == r["effective_to"]) == 2
    assert sum(1 for r in dim if r["is_current"]) == 2


def test_compact_history(silver_rows):
    hist = host_history.host_history_compact(host_history.host_observations(silver_rows)).collect()
    assert len(hist) == 3
    assert sorted((r["host_id"], r["host_is_superhost"]) for r in hist) == [(10, False), (10, True), (20, False)]


def test_fact_keys_point_to_current_rows(spark, enriched):
    rows = star.fact_listing(enriched).select("dim_host_id", "dim_property_id", "dim_roomtype_id").distinct().collect()
    kind, room = (hashlib.md5(key).hexdigest() for key in (b"apartment|entire home|2", b"entire home"))
    assert {tuple(r) for r in rows} == {(10, kind, room), (20, kind, room)}


def test_percent_rounds_away_from_zero_for_either_sign(spark):
    rows = spark.createDataFrame([(1, 3), (-1, 3), (1, -3), (400, -200), (1, 0)], "n long, d long")
    got = [r[0] for r in rows.select(round_percent(F.col("n"), F.col("d"))).collect()]
    assert got == [33.33, -33.33, -33.33, -200.0, None]
