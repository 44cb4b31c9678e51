"""Invariants of the warehouse on the small table set."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from roost import jobs
from roost.plans import host_history, marts, star
from tests.compare import normalized
from tests.conftest import data_dir


def test_fact_keeps_every_silver_row(spark):
    layers = jobs.Layers(spark, data_dir("sf0.001"))
    assert layers.fact().count() == layers.silver_listings().count()


def test_history_has_one_open_version_and_no_overlaps(spark):
    s = jobs.Layers(spark, data_dir("sf0.001")).silver_listings()
    hist = host_history.host_history_compact(host_history.host_observations(s))
    open_per_host = hist.groupBy("host_id").agg(F.count_if("is_current").alias("n"))
    assert open_per_host.where(F.col("n") != 1).count() == 0
    w = Window.partitionBy("host_id").orderBy("valid_from")
    gaps = hist.withColumn("next_from", F.lead("valid_from").over(w)).where(
        F.col("next_from").isNotNull() & (F.col("valid_to") != F.col("next_from"))
    )
    assert gaps.count() == 0


def test_mart_does_not_depend_on_partitioning(spark):
    s = jobs.Layers(spark, data_dir("sf0.001")).silver_listings()

    def mart(df):
        enriched = star.fact_with_current_host(df, star.snapshot_hosts(df), star.snapshot_properties(df))
        return normalized([tuple(r) for r in marts.mart_listing_neighbourhood(enriched).collect()])

    assert mart(s) == mart(s.repartition(3, "listing_neighbourhood")) == mart(s.repartition(17))
