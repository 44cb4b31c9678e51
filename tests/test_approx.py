"""Approximate reports stay within their stated accuracy of exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from roost import jobs
from roost.plans import activity
from tests.conftest import data_dir


def test_distinct_estimates_within_five_percent(spark):
    s = jobs.Layers(spark, data_dir("sf0.01")).silver_listings()
    approx = activity.approx_distinct_listings_by_month(s)
    exact = (
        s.withColumn("month_year", F.date_format("scraped_date", "yyyy-MM"))
        .groupBy("listing_neighbourhood", "month_year")
        .agg(F.count_distinct("listing_id").alias("l"), F.count_distinct("host_id").alias("h"))
    )
    j = approx.join(
        exact, (approx.listing_neighbourhood == exact.listing_neighbourhood) & approx.month_year.eqNullSafe(exact.month_year)
    )
    worst = j.select(
        F.max(F.abs(F.col("approx_listings") - F.col("l")) / F.col("l")), F.max(F.abs(F.col("approx_hosts") - F.col("h")) / F.col("h"))
    ).first()
    assert worst[0] <= 0.05 and worst[1] <= 0.05
    assert j.count() == exact.count()


def test_quantiles_are_group_prices_near_the_exact_rank(spark):
    s = jobs.Layers(spark, data_dir("sf0.01")).silver_listings()
    q = activity.approx_price_quantiles(s).where(F.col("listing_neighbourhood").isNotNull()).limit(20).collect()
    rows = s.where(F.col("has_availability") & (F.col("price") > 0)).withColumn("month_year", F.date_format("scraped_date", "yyyy-MM"))
    for r in q:
        prices = sorted(
            float(x[0])
            for x in rows.where((F.col("listing_neighbourhood") == r["listing_neighbourhood"]) & F.col("month_year").eqNullSafe(r["month_year"]))
            .select("price")
            .collect()
        )
        n = len(prices)
        assert n == r["rows"]
        for frac, name in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            value = float(r[name])
            assert value in prices
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert min(abs(k - frac * n) for k in ranks) <= 0.01 * n + 1
