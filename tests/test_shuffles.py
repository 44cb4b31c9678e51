"""Which columns the large tables' jobs send between tasks."""

from __future__ import annotations

import re

import pytest

from roost import jobs
from roost.plans import star


@pytest.fixture
def layers(spark, small_dir):
    """Layers as planned for tables too large to be broadcast without being asked for."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield jobs.Layers(spark, small_dir)
    spark.conf.set(name, before)


def shuffled(df) -> list[tuple[set[str], str]]:
    """The columns that each shuffle of a plan moves, and how it deals them out."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    found = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)", plan)
    return [(set(re.findall(r"(\w+)#", columns)), dealt) for columns, dealt in found]


def test_the_fact_is_built_without_shuffling_listings(layers):
    assert not [columns for columns, _ in shuffled(layers.fact()) if "price" in columns]


def test_marts_look_hosts_up_without_their_listings(layers):
    for mart in (layers.mart_listing_neighbourhood(), layers.mart_property_type()):
        by_host = [columns for columns, dealt in shuffled(mart) if dealt.startswith("hashpartitioning(host_id")]
        assert by_host
        assert not [columns for columns in by_host if columns & {"listing_id", "price", "availability_30"}]


def test_only_hosts_outside_the_snapshot_lose_their_id(spark):
    rows = [(1, "2020-04-01"), (1, "2021-01-01"), (2, "2020-04-01"), (3, None), (None, "2021-01-01")]
    silver = spark.createDataFrame(
        [(i, host, None, None, True, None, day) for i, (host, day) in enumerate(rows)],
        "listing_id int, host_id long, host_name string, host_since date, host_is_superhost boolean, host_neighbourhood string, day string",
    ).selectExpr("*", "CAST(day AS date) AS scraped_date")
    known = star.with_known_host(silver, star.snapshot_hosts(silver))
    assert {r["listing_id"]: r["host_id"] for r in known.collect()} == {0: 1, 1: 1, 2: None, 3: None, 4: None}
