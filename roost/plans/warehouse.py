"""The stored warehouse: rebuilt from raw extracts, or brought up to date after a delivery.

Each layer is written as a new table version and read back before the next layer is built,
which cuts lineage at every layer (a lost executor recomputes from the last stored layer,
not from the raw extracts) and lets every later model scan only the columns and months it
needs. A failure leaves the previously published versions readable, and a second run gives
identical tables.

Landing and silver listings are stored by delivered file and the fact by scrape month. A
refresh writes the delivered files' partitions, and those months of the fact whose rows
differ from the stored ones: a delivery also changes facts of earlier months when it moves
a host's current version. Months are compared by fingerprints stored beside the fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roost.functions.measures import month_label, month_start
from roost.plans import landing, loads, marts, silver, star
from roost.schemas import LISTING_COLUMNS
from roost.sources.raw import RawTables
from roost.sources.tables import TableStore

#: Published marts and the keys that order their views.
MARTS = {
    "dm_listing_neighbourhood": ["listing_neighbourhood", "month_year"],
    "dm_property_type": ["property_type", "room_type", "accommodates", "month_start"],
    "dm_host_neighbourhood": ["host_neighbourhood_lga", "year_month"],
}
FACT_MONTHS = "fact_listing_months"
REFRESHES = "warehouse_refreshes"


def build_warehouse(store: TableStore, raw: RawTables, as_of: dt.date | str | None = None) -> DataFrame:
    """Run ingest, silver, snapshots, dimensions, fact and marts in order.

    Returns the listing-neighbourhood mart as stored.
    """
    build_star(store, raw, as_of)
    return _publish_marts(store)


def build_star(store: TableStore, raw: RawTables, as_of: dt.date | str | None = None) -> None:
    """Rebuild all layers but the marts."""
    rows, bad = loads._landed(raw.listing_extracts, None)
    store.publish(loads.LISTINGS, rows, ["file_name"])
    store.publish(loads.QUARANTINE, bad, ["file_name"])
    store.publish("silver_listings", _silver_by_file(loads.read_listings(store)), ["file_name"])
    _publish_lookups(store, raw)
    _publish_dimensions(store, as_of)
    fact = _new_fact(store)
    store.publish("fact_listing", fact, ["scrape_month"])
    store.publish(FACT_MONTHS, month_fingerprints(store.read("fact_listing")))


def refresh_warehouse(
    store: TableStore, raw: RawTables, arrived_at: dt.datetime, as_of: dt.date | str | None = None
) -> DataFrame:
    """Add the deliveries that arrived at ``arrived_at`` to a built warehouse.

    A file delivered again replaces its earlier rows, so deliveries must be added in the order
    in which they arrived. Afterwards every table equals that of a rebuild over all deliveries
    so far. Returns month_year, rows_before, rows_after and changed for each month of the fact.
    Running again for the same delivery changes nothing and returns the first run's report.
    """
    delivered = raw.listing_extracts.where(F.col("arrived_at") == F.lit(arrived_at))
    loads.replace_files(store, landing.land_listings(delivered), landing.quarantine_listings(delivered), delivered)
    names = loads.delivered_files(delivered)
    landed = loads.read_listings(store).where(F.col("file_name").isin(names))
    store.replace_partitions("silver_listings", _silver_by_file(landed), ["file_name"], also_empty=names)
    _publish_lookups(store, raw)
    _publish_dimensions(store, as_of)

    fact = _new_fact(store)
    after = TableStore(store.spark, f"{store.root}/_staged")
    after.publish(FACT_MONTHS, month_fingerprints(fact))
    months = _compare_months(store.read(FACT_MONTHS), after.read(FACT_MONTHS))
    _report_once(store, months, arrived_at)
    changed = [row["scrape_month"] for row in months.where("changed").select("scrape_month").collect()]  # months only
    if changed:
        some = F.col("scrape_month").isin([month for month in changed if month is not None])
        some = some | F.col("scrape_month").isNull() if None in changed else some
        emptied = {"__HIVE_DEFAULT_PARTITION__" if month is None else str(month) for month in changed}
        store.replace_partitions("fact_listing", fact.where(some), ["scrape_month"], also_empty=emptied)
    store.publish(FACT_MONTHS, after.read(FACT_MONTHS))
    _publish_marts(store)
    report = store.read(REFRESHES).where(F.col("arrived_at") == F.lit(arrived_at))
    return report.select("month_year", "rows_before", "rows_after", "changed")


def month_fingerprints(fact: DataFrame) -> DataFrame:
    """Rows of each scrape month, and two sums of row hashes that ignore their order.

    Hashes skip nulls, so each row is hashed with the list of its null columns.
    """
    columns = [c for c in fact.columns if c != "scrape_month"]
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])

    def total(seed: int):
        return F.sum(F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(20,0)"))

    return fact.groupBy("scrape_month").agg(
        F.count(F.lit(1)).alias("rows"), total(1).alias("fingerprint"), total(2).alias("second_fingerprint")
    )


def _compare_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each month's rows before and after, and whether any row differs."""
    b, a = before.alias("b"), after.alias("a")
    same = F.lit(True)
    for c in ("rows", "fingerprint", "second_fingerprint"):
        same = same & F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))
    return b.join(a, F.col("b.scrape_month").eqNullSafe(F.col("a.scrape_month")), "full").select(
        F.coalesce("b.scrape_month", "a.scrape_month").alias("scrape_month"),
        F.coalesce("b.rows", F.lit(0)).alias("rows_before"),
        F.coalesce("a.rows", F.lit(0)).alias("rows_after"),
        (~same).alias("changed"),
    )


def _report_once(store: TableStore, months: DataFrame, arrived_at: dt.datetime) -> None:
    """Keep the report of a delivery's first run: a repeated run finds nothing changed."""
    at = F.lit(arrived_at).cast("timestamp")
    if store.exists(REFRESHES) and not store.read(REFRESHES).where(F.col("arrived_at") == at).isEmpty():
        return
    report = months.select(month_label("scrape_month").alias("month_year"), "rows_before", "rows_after", "changed")
    store.append(REFRESHES, report.withColumn("arrived_at", at))


def _silver_by_file(landed: DataFrame) -> DataFrame:
    return silver.silver_listings(landed, keep=["file_name"])


def _publish_lookups(store: TableStore, raw: RawTables) -> None:
    loads.publish_lookups(store, raw)
    store.publish("lga_codes_key_violations", landing.check_primary_key(raw.lga_codes, "lga_code"))
    store.publish("silver_census_g01", silver.silver_census_g01(store.read("census_g01")))
    store.publish("silver_census_g02", silver.silver_census_g02(store.read("census_g02")))
    store.publish("silver_lga_codes", silver.silver_lga_codes(store.read("lga_codes")))
    store.publish("silver_lga_suburbs", silver.silver_lga_suburbs(store.read("lga_suburbs")))
    store.publish("dim_lga", star.dim_lga(store.read("silver_lga_codes")))


def _publish_dimensions(store: TableStore, as_of: dt.date | str | None) -> None:
    s = store.read("silver_listings")
    as_of = as_of or star.DEFAULT_AS_OF
    store.publish("snapshot_hosts", star.snapshot_hosts(s, as_of))
    store.publish("snapshot_properties", star.snapshot_properties(s, as_of))
    store.publish("snapshot_room_types", star.snapshot_room_types(s, as_of))
    store.publish("dim_host", star.dim_host(store.read("snapshot_hosts")))
    store.publish("dim_property", star.dim_property(store.read("snapshot_properties")))
    store.publish("dim_room_type", star.dim_room_type(store.read("snapshot_room_types")))


def _new_fact(store: TableStore) -> DataFrame:
    """The fact over the stored silver listings and snapshots, with its scrape month."""
    fact = star.fact_with_known_host(
        store.read("silver_listings").select(*LISTING_COLUMNS), store.read("snapshot_hosts"), store.read("snapshot_properties")
    )
    return fact.withColumn("scrape_month", month_start(F.col("scraped_date")))


def _publish_marts(store: TableStore) -> DataFrame:
    """Publish the marts over the stored fact and current hosts; returns the listing-neighbourhood mart."""
    fact = store.read("fact_listing").select(*star.FACT_COLUMNS).withColumn("host_id", F.col("dim_host_id"))
    current = store.read("dim_host").where("is_current").select("host_id", "host_is_superhost")
    hosts = marts.neighbourhood_hosts(fact).join(current, "host_id", "left")
    store.publish("dm_listing_neighbourhood", marts.mart_listing_neighbourhood(fact, hosts))
    hosts = marts.property_type_hosts(fact).join(current, "host_id", "left")
    store.publish("dm_property_type", marts.mart_property_type(fact, hosts))
    store.publish("dm_host_neighbourhood", marts.mart_host_neighbourhood(fact, store.read("dim_lga")))
    for name, keys in MARTS.items():
        store.publish_view(name, store.read(name).orderBy(*[F.col(k).asc_nulls_last() for k in keys]))
    return store.spark.table("dm_listing_neighbourhood")
