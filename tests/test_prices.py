"""The price model on held-out listings, and the mart with superhosts as they stood."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import mean, median

from pyspark.sql import functions as F

from roost import jobs


def test_price_model_beats_the_median_on_held_out_listings(spark, small_dir):
    rows = jobs.listing_price_model(spark, small_dir).collect()
    usual = float(median(r["price"] for r in rows if not r["held_out"]))
    held_out = [(float(r["price"]), r["expected_price"]) for r in rows if r["held_out"]]
    error = mean(abs(math.log(price / expected)) for price, expected in held_out)
    assert error <= 0.75 * mean(abs(math.log(price / usual)) for price, _ in held_out)
    assert all(r["held_out"] == (r["listing_id"] % 5 == 0) for r in rows)


def test_scaled_prices_leave_the_index_unchanged(spark, small_dir):
    silver = jobs.Layers(spark, small_dir).silver_listings()
    found = [
        {(r[0], r[1]): r[4] for r in jobs.prices.matched_price_index(df).collect()}
        for df in (silver, silver.withColumn("price", F.col("price") * 3))
    ]
    assert found[0].keys() == found[1].keys() and all(math.isclose(found[0][k], found[1][k], rel_tol=1e-9) for k in found[0])


def test_mart_with_superhosts_as_they_stood(spark, small_dir):
    hosts, super_hosts = defaultdict(set), defaultdict(set)
    status = {(r["host_id"], r["scraped_date"]): r["host_is_superhost"] for r in jobs.Layers(spark, small_dir).host_observations().collect()}
    for r in jobs.Layers(spark, small_dir).silver_listings().collect():
        month = r["scraped_date"].strftime("%m-%Y") if r["scraped_date"] else None
        hosts[r["listing_neighbourhood"], month].add(r["host_id"])
        if status.get((r["host_id"], r["scraped_date"])):
            super_hosts[r["listing_neighbourhood"], month].add(r["host_id"])
    then = {(r[0], r[1]): r.asDict() for r in jobs.host_history_as_of_mart(spark, small_dir).collect()}
    now = {(r[0], r[1]): r.asDict() for r in jobs.mart_listing_neighbourhood(spark, small_dir).collect()}
    assert then.keys() == now.keys()
    counts = lambda groups: sorted(map(len, groups.values()))
    assert sorted(r["distinct_hosts"] for r in then.values()) == counts(hosts)
    total = sum(r["superhost_rate"] * r["distinct_hosts"] / 100 for r in then.values())
    assert round(total) == sum(map(len, super_hosts.values()))
    for key, row in then.items():
        for own in ("distinct_hosts", "superhost_rate"):
            row.pop(own), now[key].pop(own)
        assert row == now[key]
