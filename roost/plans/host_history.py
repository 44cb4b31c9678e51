"""Host history: compact versions, date-by-date merges and point-in-time facts.

Observations are silver rows with a scrape date, reduced to one row per
(host_id, scraped_date): the greatest by the tracked attributes (ascending,
nulls first). The reduction is a partial aggregate, so a host with a large
share of rows costs one row per scrape date afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roost.operators.history import compact_history, join_as_of, last_per_key, scd2_merge
from roost.schemas import HOST_TRACKED_COLUMNS

HISTORY_COLUMNS = ["host_id", *HOST_TRACKED_COLUMNS, "valid_from", "valid_to", "is_current"]


def host_observations(silver: DataFrame) -> DataFrame:
    """One row per (host_id, scraped_date) with the tracked host attributes."""
    dated = silver.where(F.col("scraped_date").isNotNull())
    return last_per_key(dated, ["host_id", "scraped_date"], HOST_TRACKED_COLUMNS)


def host_history_compact(observations: DataFrame) -> DataFrame:
    """One version per real change of the tracked attributes, half-open ranges."""
    return compact_history(observations, "host_id", HOST_TRACKED_COLUMNS, "scraped_date").select(*HISTORY_COLUMNS)


def empty_history(spark) -> DataFrame:
    schema = "host_id bigint, host_name string, host_since date, host_is_superhost boolean, host_neighbourhood string, valid_from date, valid_to date, is_current boolean"
    return spark.createDataFrame([], schema)


def merge_host_batch(history: DataFrame, observations: DataFrame, day: dt.date | str) -> DataFrame:
    """Merge the observations of one scrape date into host history."""
    d = F.lit(day).cast("date")
    batch = observations.where(F.col("scraped_date") == d)
    return scd2_merge(history, batch, "host_id", HOST_TRACKED_COLUMNS, d).select(*HISTORY_COLUMNS)


def scd2_merge_hosts(observations: DataFrame, day: dt.date | str) -> DataFrame:
    """History after merging date ``day`` into the history of all earlier dates.

    The earlier history is built in one pass as compact versions, which equals
    replaying the earlier dates one by one.
    """
    before = host_history_compact(observations.where(F.col("scraped_date") < F.lit(day).cast("date")))
    return merge_host_batch(before, observations, day)


def neighbourhood_hosts_as_of(silver: DataFrame) -> DataFrame:
    """The hosts seen in each neighbourhood on each scrape date, with ``host_is_superhost`` as it stood; null without a date."""
    history = host_history_compact(host_observations(silver)).checkpoint()
    versions = history.select("host_id", "host_is_superhost", "valid_from", "valid_to")
    seen = silver.select("listing_neighbourhood", "scraped_date", "host_id").distinct()
    return join_as_of(seen, versions, "host_id", "scraped_date").drop("valid_from", "valid_to")


def fact_listing_as_of(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Each silver row with host attributes as they stood on its scrape date.

    Give ``history`` as a stored table: the join can then split the rows of a host with a large share.
    """
    versions = history.select(
        "host_id",
        F.col("host_name").alias("__h_name"),
        F.col("host_is_superhost").alias("__h_superhost"),
        F.col("host_neighbourhood").alias("__h_neighbourhood"),
        "valid_from",
        "valid_to",
    )
    facts = silver.select(
        "listing_id", "scrape_id", "scraped_date", "host_id", "listing_neighbourhood", "price", "has_availability", "availability_30"
    )
    j = join_as_of(facts, versions, "host_id", "scraped_date")
    return j.select(
        "listing_id",
        "scrape_id",
        "scraped_date",
        "host_id",
        F.col("__h_name").alias("host_name"),
        F.col("__h_superhost").alias("host_is_superhost"),
        F.col("__h_neighbourhood").alias("host_neighbourhood"),
        "listing_neighbourhood",
        "price",
        "has_availability",
        "availability_30",
    )


def replay(store, observations: DataFrame) -> DataFrame:
    """Build history by merging each scrape date's batch in ascending date order.

    ``observations`` should be stored partitioned by ``scraped_date`` so each
    batch read prunes to one date. After every merge the history is written as a
    new table version and read back, so a merge's plan never holds the one before
    and a failed run can resume from the last written version.
    """
    days = [r[0] for r in observations.select("scraped_date").distinct().orderBy("scraped_date").toLocalIterator()]
    history = empty_history(observations.sparkSession)
    for day in days:
        store.publish("host_history", merge_host_batch(history, observations, day))
        history = store.read("host_history")
    return history.select(*HISTORY_COLUMNS)


# ---------------------------------------------------------------- reference SQL

HOST_OBSERVATIONS_SQL = """
SELECT host_id, scraped_date, host_name, host_since, host_is_superhost, host_neighbourhood FROM (
  SELECT *, row_number() OVER (PARTITION BY host_id, scraped_date ORDER BY host_name DESC NULLS LAST,
         host_since DESC NULLS LAST, host_is_superhost DESC NULLS LAST, host_neighbourhood DESC NULLS LAST) AS rn
  FROM silver_listings WHERE scraped_date IS NOT NULL) WHERE rn = 1
"""

HOST_HISTORY_COMPACT_SQL = """
WITH seq AS (
  SELECT *, lag(scraped_date) OVER w AS prev_date,
         lag(host_name) OVER w AS p1, lag(host_since) OVER w AS p2, lag(host_is_superhost) OVER w AS p3, lag(host_neighbourhood) OVER w AS p4
  FROM host_observations WINDOW w AS (PARTITION BY host_id ORDER BY scraped_date)
),
starts AS (
  SELECT host_id, host_name, host_since, host_is_superhost, host_neighbourhood, scraped_date AS valid_from FROM seq
  WHERE prev_date IS NULL OR host_name IS DISTINCT FROM p1 OR host_since IS DISTINCT FROM p2
     OR host_is_superhost IS DISTINCT FROM p3 OR host_neighbourhood IS DISTINCT FROM p4
)
SELECT *, lead(valid_from) OVER (PARTITION BY host_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY host_id ORDER BY valid_from) IS NULL AS is_current
FROM starts
"""

FACT_LISTING_AS_OF_SQL = """
SELECT s.listing_id, s.scrape_id, s.scraped_date, s.host_id, h.host_name, h.host_is_superhost, h.host_neighbourhood,
       s.listing_neighbourhood, s.price, s.has_availability, s.availability_30
FROM silver_listings s LEFT JOIN host_history_compact h
  ON s.host_id = h.host_id AND h.valid_from <= s.scraped_date AND (h.valid_to IS NULL OR s.scraped_date < h.valid_to)
"""
