"""Gold star schema: snapshots, dimensions and the listing fact.

Snapshots take silver rows of the twelve months before ``as_of`` (inclusive
lower bound, no upper bound). Dimensions derive validity ranges from snapshot
rows. The fact keeps every silver row and attaches the keys of current
dimension versions.

Scale: the host dimension is as large as the recent fact and one host may own a
large share of rows, so its ranges are computed from counted (host, date,
attributes) groups and the current version per host by a partial ``max``
aggregate. Property and room-type keys are bounded by the number of distinct
listing types and are broadcast after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roost.functions.keys import surrogate_key
from roost.functions.measures import month_start
from roost.operators.history import check_snapshot, check_snapshot_rerun, last_per_key, validity_ranges
from roost.operators.joins import bounded_broadcast, broadcast_if_small
from roost.schemas import HOST_TRACKED_COLUMNS

DEFAULT_AS_OF = dt.date(2021, 4, 30)
SNAPSHOT_MONTHS = 12

FACT_COLUMNS = [
    "listing_id",
    "scrape_id",
    "scraped_date",
    "dim_host_id",
    "dim_property_id",
    "dim_roomtype_id",
    "dim_neighbourhood_id",
    "price",
    "has_availability",
    "availability_30",
    "number_of_reviews",
    "review_scores_rating",
    "property_type",
    "room_type",
    "accommodates",
    "listing_neighbourhood",
    "host_neighbourhood",
]


def _as_of(as_of: dt.date | str | None) -> Column:
    return F.lit(as_of or DEFAULT_AS_OF).cast("date")


def recent_rows(silver: DataFrame, as_of: dt.date | str | None = None, months: int = SNAPSHOT_MONTHS) -> DataFrame:
    """Rows scraped on or after ``as_of`` minus ``months``; null dates drop."""
    return silver.where(F.col("scraped_date") >= F.add_months(_as_of(as_of), -months))


def property_key(property_type: Column, room_type: Column, accommodates: Column) -> Column:
    """MD5 of property type, room type and capacity joined by pipes."""
    return surrogate_key(property_type, room_type, accommodates)


def room_type_key(room_type: Column) -> Column:
    return surrogate_key(room_type)


def snapshot_hosts(silver: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """One host record per recent silver row; no reduction per host."""
    return recent_rows(silver, as_of).select(
        "host_id", "host_name", "host_since", "host_is_superhost", "host_neighbourhood", "scraped_date"
    )


def snapshot_properties(silver: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Each (property type, room type, capacity) on each recent scrape date."""
    distinct = recent_rows(silver, as_of).select("property_type", "room_type", "accommodates", "scraped_date").distinct()
    return distinct.select(
        property_key(F.col("property_type"), F.col("room_type"), F.col("accommodates")).alias("property_id"),
        "property_type",
        "room_type",
        "accommodates",
        "scraped_date",
    )


def snapshot_room_types(silver: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Each room type on each recent scrape date."""
    distinct = recent_rows(silver, as_of).select("room_type", "scraped_date").distinct()
    return distinct.select(room_type_key(F.col("room_type")).alias("room_type_id"), "room_type", "scraped_date")


def dim_host(snapshot: DataFrame) -> DataFrame:
    """A validity range for every host snapshot row, one current row per host.

    Per host, rows are ordered by date and then the four tracked attributes
    ascending with nulls first.
    """
    ranged = validity_ranges(snapshot, ["host_id"], "scraped_date", HOST_TRACKED_COLUMNS)
    return ranged.select(
        "host_id", *HOST_TRACKED_COLUMNS, "effective_from", "effective_to", "is_current"
    )


def dim_property(snapshot: DataFrame) -> DataFrame:
    ranged = validity_ranges(snapshot, ["property_id"], "scraped_date", carry=["property_type", "room_type", "accommodates"])
    return ranged.select(
        "property_id", "property_type", "room_type", "accommodates", "effective_from", "effective_to", "is_current"
    )


def dim_room_type(snapshot: DataFrame) -> DataFrame:
    ranged = validity_ranges(snapshot, ["room_type_id"], "scraped_date", carry=["room_type"])
    return ranged.select("room_type_id", "room_type", "effective_from", "effective_to", "is_current")


def dim_lga(silver_codes: DataFrame) -> DataFrame:
    """Each cleaned LGA code with its name and the MD5 of the code."""
    return silver_codes.select(surrogate_key(F.col("lga_code")).alias("lga_id"), "lga_code", "lga_name")


def current_hosts(snapshot: DataFrame) -> DataFrame:
    """The current dimension row of each host: host_id and its tracked values.

    Equal to ``dim_host(...).where(is_current)`` but computed by a partial
    aggregate (the greatest row by date, then attributes), which never gathers
    a host's rows in one task.
    """
    return last_per_key(snapshot, ["host_id"], ["scraped_date", *HOST_TRACKED_COLUMNS]).drop("scraped_date")


def current_keys(snapshot: DataFrame, key: str) -> DataFrame:
    """Keys that have a current version (every key in a snapshot has one)."""
    return snapshot.select(key).distinct()


def with_current_host(listings: DataFrame, host_snapshot: DataFrame) -> DataFrame:
    """Listings with the ``host_id`` and ``host_is_superhost`` of the host's current version.

    Both are null where the snapshot lacks the host. Current hosts are checkpointed first:
    joined as a table read back, both sides of the join come straight from a shuffle, which
    lets adaptive execution split the partition of a host that owns a large share of rows.
    """
    current = current_hosts(host_snapshot).select("host_id", "host_is_superhost").checkpoint()
    hosts = current.select(F.col("host_id").alias("__host"), F.col("host_is_superhost").alias("__superhost"))
    joined = listings.join(hosts, listings["host_id"] == hosts["__host"], "left")
    return joined.withColumns({"host_id": F.col("__host"), "host_is_superhost": F.col("__superhost")}).drop(
        "__host", "__superhost"
    )


def with_known_host(listings: DataFrame, host_snapshot: DataFrame) -> DataFrame:
    """Listings whose ``host_id`` is null where the snapshot lacks the host; without superhost status.

    Few hosts are missing from the snapshot: those seen only before its window or without a date.
    They are looked up instead of the many others, so listings are not shuffled by host.
    """
    known = host_snapshot.select("host_id").distinct()
    missing = listings.select("host_id").distinct().join(known, "host_id", "left_anti")
    missing = bounded_broadcast(missing.select(F.col("host_id").alias("__missing")))
    joined = listings.drop("host_is_superhost").join(missing, F.col("host_id") == F.col("__missing"), "left")
    return joined.withColumn("host_id", F.when(F.col("__missing").isNull(), F.col("host_id"))).drop("__missing")


def fact_with_known_host(silver: DataFrame, host_snapshot: DataFrame, property_snapshot: DataFrame) -> DataFrame:
    """Fact columns of every silver row, with the keys of current dimension versions."""
    return _with_keys(with_known_host(silver, host_snapshot), property_snapshot).select(*FACT_COLUMNS)


def fact_with_current_host(silver: DataFrame, host_snapshot: DataFrame, property_snapshot: DataFrame) -> DataFrame:
    """Fact columns plus ``host_id`` and ``host_is_superhost`` of the current host."""
    keyed = _with_keys(with_current_host(silver, host_snapshot), property_snapshot)
    return keyed.select(*FACT_COLUMNS, "host_id", "host_is_superhost")


def _with_keys(hosted: DataFrame, property_snapshot: DataFrame) -> DataFrame:
    """Listings, whose ``host_id`` is that of a current host or null, with the keys of all dimensions.

    Only the stored fact needs the property and room-type keys, so only it pays for the pass
    that collects them. Every room type of the snapshot window appears in the property
    snapshot, so both key lists come from one aggregate. They are broadcast if small, so the
    rows of a common room type stay spread over tasks.
    """
    kinds = property_snapshot.select("property_id", "room_type").distinct().checkpoint()
    properties = broadcast_if_small(kinds.select(F.col("property_id").alias("dim_property_id")).distinct())
    rooms = broadcast_if_small(kinds.select(room_type_key(F.col("room_type")).alias("dim_roomtype_id")).distinct())
    keyed = hosted.withColumns(
        {
            "dim_host_id": F.col("host_id"),
            "dim_neighbourhood_id": surrogate_key(F.col("listing_neighbourhood"), F.col("host_neighbourhood")),
            "__property": property_key(F.col("property_type"), F.col("room_type"), F.col("accommodates")),
            "__room": room_type_key(F.col("room_type")),
        }
    )
    keyed = keyed.join(properties, F.col("__property") == F.col("dim_property_id"), "left")
    return keyed.join(rooms, F.col("__room") == F.col("dim_roomtype_id"), "left")


def fact_listing(enriched: DataFrame) -> DataFrame:
    """The listing fact: one row per silver row with current dimension keys."""
    return enriched.select(*FACT_COLUMNS)


def scrape_month(fact: DataFrame) -> Column:
    """Partition value of a fact row: the first day of its scrape month."""
    return month_start(F.col("scraped_date"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the silver views; the snapshot window starts 12 months before
# the default as_of (2021-04-30), inclusive.

SNAPSHOT_HOSTS_SQL = """
SELECT host_id, host_name, host_since, host_is_superhost, host_neighbourhood, scraped_date
FROM silver_listings WHERE scraped_date >= DATE '2021-04-30' - INTERVAL 12 MONTH
"""

SNAPSHOT_PROPERTIES_SQL = """
SELECT md5(property_type || '|' || room_type || '|' || CAST(accommodates AS VARCHAR)) AS property_id,
       property_type, room_type, accommodates, scraped_date
FROM (SELECT DISTINCT property_type, room_type, accommodates, scraped_date FROM silver_listings
      WHERE scraped_date >= DATE '2021-04-30' - INTERVAL 12 MONTH)
"""

SNAPSHOT_ROOM_TYPES_SQL = """
SELECT md5(room_type) AS room_type_id, room_type, scraped_date
FROM (SELECT DISTINCT room_type, scraped_date FROM silver_listings
      WHERE scraped_date >= DATE '2021-04-30' - INTERVAL 12 MONTH)
"""

DIM_HOST_SQL = """
SELECT host_id, host_name, host_since, host_is_superhost, host_neighbourhood,
       scraped_date AS effective_from,
       lead(scraped_date) OVER w AS effective_to,
       lead(scraped_date) OVER w IS NULL AS is_current
FROM snapshot_hosts
WINDOW w AS (PARTITION BY host_id ORDER BY scraped_date, host_name NULLS FIRST, host_since NULLS FIRST,
             host_is_superhost NULLS FIRST, host_neighbourhood NULLS FIRST)
"""

DIM_PROPERTY_SQL = """
SELECT property_id, property_type, room_type, accommodates, scraped_date AS effective_from,
       lead(scraped_date) OVER (PARTITION BY property_id ORDER BY scraped_date) AS effective_to,
       lead(scraped_date) OVER (PARTITION BY property_id ORDER BY scraped_date) IS NULL AS is_current
FROM snapshot_properties
"""

DIM_ROOM_TYPE_SQL = """
SELECT room_type_id, room_type, scraped_date AS effective_from,
       lead(scraped_date) OVER (PARTITION BY room_type_id ORDER BY scraped_date) AS effective_to,
       lead(scraped_date) OVER (PARTITION BY room_type_id ORDER BY scraped_date) IS NULL AS is_current
FROM snapshot_room_types
"""

DIM_LGA_SQL = "SELECT md5(lga_code) AS lga_id, lga_code, lga_name FROM silver_lga_codes"

CURRENT_HOSTS_SQL = "SELECT host_id, host_is_superhost FROM dim_host WHERE is_current"

LISTINGS_WITH_HOST_SQL = """
SELECT s.* EXCLUDE (host_id, host_is_superhost), h.host_id, h.host_id AS dim_host_id, h.host_is_superhost
FROM silver_listings s LEFT JOIN current_hosts h USING (host_id)
"""


def snapshot_hosts_rerun(
    silver: DataFrame, first_as_of: dt.date | str = dt.date(2021, 1, 31), as_of: dt.date | str | None = None
) -> DataFrame:
    """Capture host snapshots at ``first_as_of`` (rows scraped up to that day)
    and again at ``as_of`` over all rows, as the check strategy does on an
    unreduced source. Returns the snapshot after the second run, one row per
    distinct version with its ``copies``, ``valid_from`` and ``valid_to``."""
    first_source = snapshot_hosts(silver.where(F.col("scraped_date") <= F.lit(first_as_of).cast("date")), first_as_of)
    first = check_snapshot(first_source, F.lit(first_as_of).cast("date"))
    return check_snapshot_rerun(first, snapshot_hosts(silver, as_of), "host_id", HOST_TRACKED_COLUMNS, _as_of(as_of))
