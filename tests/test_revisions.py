"""Revisions of published figures against the figures computed anew after every delivery."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from roost.plans import landing, revisions, silver
from roost.sources.raw import RawTables
from tests.conftest import data_dir


def figures(deliveries, until):
    """Active listings and revenue per neighbourhood and month, from each file's latest delivery so far."""
    latest = {}
    for file_name, arrived_at in sorted(deliveries):
        if arrived_at <= until:
            latest[file_name] = deliveries[file_name, arrived_at]
    listings, revenue = defaultdict(set), defaultdict(int)
    for row in (row for rows in latest.values() for row in rows):
        if row["has_availability"] and row["scraped_date"]:
            key = row["listing_neighbourhood"], row["scraped_date"].replace(day=1)
            listings[key].add(row["listing_id"])
            revenue[key] += (30 - row["availability_30"]) * row["price"]
    return {key: (len(found), revenue[key]) for key, found in listings.items()}


def test_revisions_equal_the_figures_after_every_delivery(spark):
    extracts = RawTables(spark, data_dir("sf0.001")).listing_extracts
    # made-up deliveries: October again without a readable row, and once more as it was
    october = extracts.where(F.col("file_name") == "10_2020.csv")
    extracts = extracts.unionByName(october.withColumns({"price": F.lit("abc"), "arrived_at": F.lit(dt.datetime(2021, 5, 1))}))
    extracts = extracts.unionByName(october.withColumn("arrived_at", F.lit(dt.datetime(2021, 5, 2))))
    found = revisions.published_figure_revisions(extracts).collect()

    deliveries = {(r[0], r[1]): [] for r in extracts.select("file_name", "arrived_at").distinct().collect()}
    typed = extracts.where(landing.readable_numbers()).select(*landing.typed_listing_columns(), "file_name", "arrived_at")
    for row in silver.silver_listings(typed, keep=["file_name", "arrived_at"]).collect():
        deliveries[row["file_name"], row["arrived_at"]].append(row)
    expected, before, count = [], {}, defaultdict(int)
    for at in sorted({arrived_at for _, arrived_at in deliveries}):
        now = figures(deliveries, at)
        for key in before.keys() | now.keys():
            if now.get(key, (0, 0)) != before.get(key, (0, 0)):
                expected.append((*key, at, count[key], *now.get(key, (0, 0))))
                count[key] += 1
        before = now
    assert max(count.values()) >= 4
    assert sorted(map(tuple, found)) == sorted(expected)
