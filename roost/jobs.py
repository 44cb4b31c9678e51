"""Runnable jobs: one function per published result, taking (spark, source_dir).

``source_dir`` is the folder holding the raw tables as ``<name>.parquet``. A job
builds its lazy plan from the raw tables, so its work grows with them. Jobs
whose result is a stored table write it into a fresh folder under the shared
work root (``spark.checkpoint.dir``) and return the table as read back.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roost.plans import activity, audits, bronze, census, constraints, host_history, landing, loads, marts, prices, questions, revisions, silver, star, warehouse
from roost.sources.raw import RawTables
from roost.session import tune
from roost.sources.tables import TableStore, fresh_folder


def job(fn):
    """Mark a (spark, source_dir) entry point; applies the session's job settings."""

    @functools.wraps(fn)
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        tune(spark)
        return fn(spark, source_dir)

    return run


class Layers:
    """Lazy warehouse layers derived from one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None):
        self.spark = spark
        self.raw = RawTables(spark, source_dir)
        self.as_of = as_of or star.DEFAULT_AS_OF

    # landing
    def landing_listings(self) -> DataFrame:
        return landing.ingest_listing_extracts(self.raw.listing_extracts)

    def landing_census_g01(self) -> DataFrame:
        return landing.ingest_census_g01(self.raw.census_g01)

    def landing_census_g02(self) -> DataFrame:
        return landing.ingest_census_g02(self.raw.census_g02)

    def landing_lga_codes(self) -> DataFrame:
        return landing.ingest_lga_codes(self.raw.lga_codes)

    def landing_lga_suburbs(self) -> DataFrame:
        return landing.ingest_lga_suburbs(self.raw.lga_suburbs)

    # silver
    def silver_listings(self) -> DataFrame:
        return silver.silver_listings(self.landing_listings())

    def silver_census_g01(self) -> DataFrame:
        return silver.silver_census_g01(self.landing_census_g01())

    def silver_census_g02(self) -> DataFrame:
        return silver.silver_census_g02(self.landing_census_g02())

    def silver_lga_codes(self) -> DataFrame:
        return silver.silver_lga_codes(self.landing_lga_codes())

    def silver_lga_suburbs(self) -> DataFrame:
        return silver.silver_lga_suburbs(self.landing_lga_suburbs())

    # gold
    def dim_lga(self) -> DataFrame:
        return star.dim_lga(self.silver_lga_codes())

    def hosted_listings(self) -> DataFrame:
        """Silver listings with the id of their current host, for reports that need no other dimension keys."""
        s = self.silver_listings()
        return star.with_known_host(s, star.snapshot_hosts(s, self.as_of)).withColumn("dim_host_id", F.col("host_id"))

    def with_current_status(self, hosts: DataFrame) -> DataFrame:
        """Hosts of groups of listings with their current superhost status; without an id if they have no current version."""
        return star.with_current_host(hosts, star.snapshot_hosts(self.silver_listings(), self.as_of))

    def mart_listing_neighbourhood(self, mart: Callable[..., DataFrame] = marts.mart_listing_neighbourhood) -> DataFrame:
        s = self.silver_listings()
        return mart(s, self.with_current_status(marts.neighbourhood_hosts(s)))

    def mart_property_type(self) -> DataFrame:
        s = self.silver_listings()
        return marts.mart_property_type(s, self.with_current_status(marts.property_type_hosts(s)))

    def fact(self) -> DataFrame:
        s = self.silver_listings()
        return star.fact_with_known_host(s, star.snapshot_hosts(s, self.as_of), star.snapshot_properties(s, self.as_of))

    def host_observations(self) -> DataFrame:
        return host_history.host_observations(self.silver_listings())


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, fresh_folder(spark, label))


def _stored(spark: SparkSession, label: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table in a fresh folder and return it as read back."""
    store = _store(spark, label)
    store.publish(label, df, partition_by or [])
    return store.read(label).select(*df.columns)


def _ordered_view(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
    ordered = df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])
    ordered.createOrReplaceTempView(name)
    return ordered


# ------------------------------------------------------------------ landing


@job
def ingest_listing_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing listings of every file's latest delivery, stored by file."""
    return loads.ingest_all(_store(spark, "landing"), RawTables(spark, source_dir))


@job
def load_initial_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load: the May 2020 file and the four lookups replace the landing tables."""
    return loads.load_initial(_store(spark, "landing"), RawTables(spark, source_dir))


@job
def append_monthly_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load, then the eleven later files appended in calendar order."""
    store = _store(spark, "landing")
    raw = RawTables(spark, source_dir)
    names = loads.extract_file_names()
    loads.load_initial(store, raw, names[0])
    return loads.append_months(store, raw, names[1:])


@job
def reload_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload all twelve files into an empty landing table (replacing their months)."""
    return loads.reload_months(_store(spark, "landing"), RawTables(spark, source_dir), loads.extract_file_names())


@job
def ingest_census_g02(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    store = _store(spark, "landing")
    store.publish("census_g02_quarantine", landing.quarantine_census_g02(raw.census_g02))
    store.publish("census_g02", landing.ingest_census_g02(raw.census_g02))
    return store.read("census_g02")


@job
def ingest_lga_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing LGA codes; primary-key violations of the delivered codes are stored as a report."""
    raw = RawTables(spark, source_dir)
    store = _store(spark, "landing")
    landed = landing.ingest_lga_codes(raw.lga_codes)
    store.publish("lga_codes", landed)
    store.publish("lga_codes_key_violations", landing.check_primary_key(raw.lga_codes, "lga_code"))
    return store.read("lga_codes")


@job
def ingest_lga_suburbs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "lga_suburbs", landing.ingest_lga_suburbs(RawTables(spark, source_dir).lga_suburbs))


@job
def check_lga_code_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or null LGA codes in the code list as delivered."""
    return landing.check_primary_key(RawTables(spark, source_dir).lga_codes, "lga_code")


@job
def upsert_listing_scrapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed listing-scrape table built by merging each delivery in arrival order."""
    return loads.upsert_deliveries(_store(spark, "upsert"), RawTables(spark, source_dir).listing_extracts)


# ------------------------------------------------------------------ silver


@job
def silver_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "silver_listings", Layers(spark, source_dir).silver_listings())


@job
def silver_census_g02(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "silver_census_g02", Layers(spark, source_dir).silver_census_g02())


@job
def silver_lga_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "silver_lga_codes", Layers(spark, source_dir).silver_lga_codes())


@job
def silver_lga_suburbs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "silver_lga_suburbs", Layers(spark, source_dir).silver_lga_suburbs())


@job
def dedupe_listing_scrapes(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.dedupe_listing_scrapes(Layers(spark, source_dir).landing_listings())


# ------------------------------------------------------------------ star schema


@job
def snapshot_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Layers(spark, source_dir).silver_listings()
    return _stored(spark, "snapshot_hosts", star.snapshot_hosts(s, star.DEFAULT_AS_OF))


@job
def snapshot_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Layers(spark, source_dir).silver_listings()
    return _stored(spark, "snapshot_properties", star.snapshot_properties(s, star.DEFAULT_AS_OF))


@job
def snapshot_room_types(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Layers(spark, source_dir).silver_listings()
    return _stored(spark, "snapshot_room_types", star.snapshot_room_types(s, star.DEFAULT_AS_OF))


@job
def dim_host(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "dim_host", star.dim_host(snapshot_hosts(spark, source_dir)))


@job
def dim_property(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "dim_property", star.dim_property(snapshot_properties(spark, source_dir)))


@job
def dim_room_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "dim_room_type", star.dim_room_type(snapshot_room_types(spark, source_dir)))


@job
def dim_lga(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "dim_lga", Layers(spark, source_dir).dim_lga())


@job
def fact_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing fact stored by scrape month."""
    fact = Layers(spark, source_dir).fact()
    store = _store(spark, "fact")
    store.publish("fact_listing", fact.withColumn("scrape_month", F.trunc("scraped_date", "month")), ["scrape_month"])
    return store.read("fact_listing").select(*star.FACT_COLUMNS)


# ------------------------------------------------------------------ host history


@job
def host_history_compact(spark: SparkSession, source_dir: str) -> DataFrame:
    return host_history.host_history_compact(Layers(spark, source_dir).host_observations())


@job
def scd2_merge_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the latest scrape date into the history of the earlier dates."""
    obs = _stored(spark, "host_observations", Layers(spark, source_dir).host_observations())
    latest = obs.agg(F.max("scraped_date")).first()[0]
    return _stored(spark, "host_history", host_history.scd2_merge_hosts(obs, latest))


@job
def replay_host_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host history built by merging every scrape date's batch in date order."""
    obs = _stored(spark, "host_observations", Layers(spark, source_dir).host_observations(), ["scraped_date"])
    return host_history.replay(TableStore(spark, fresh_folder(spark, "host-history")), obs)


@job
def fact_listing_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    s = layers.silver_listings()
    return host_history.fact_listing_as_of(s, host_history.host_history_compact(host_history.host_observations(s)).checkpoint())


@job
def host_history_as_of_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The listing-neighbourhood mart with superhosts as they stood on each scrape date, published as an ordered view."""
    s = Layers(spark, source_dir).silver_listings()
    df = marts.mart_listing_neighbourhood(s, host_history.neighbourhood_hosts_as_of(s))
    return _ordered_view(df, "dm_listing_neighbourhood_as_of", ["listing_neighbourhood", "month_year"])


@job
def matched_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly price index per neighbourhood, moved only by listings priced in consecutive months."""
    return prices.matched_price_index(Layers(spark, source_dir).silver_listings())


@job
def listing_price_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priced listings with the nightly price that their features suggest."""
    return prices.listing_price_model(Layers(spark, source_dir).silver_listings())


# ------------------------------------------------------------------ marts


@job
def mart_listing_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly listing-neighbourhood mart, published as an ordered view."""
    df = Layers(spark, source_dir).mart_listing_neighbourhood()
    return _ordered_view(df, "dm_listing_neighbourhood", ["listing_neighbourhood", "month_year"])


@job
def mart_listing_neighbourhood_fixed(spark: SparkSession, source_dir: str) -> DataFrame:
    df = Layers(spark, source_dir).mart_listing_neighbourhood(marts.mart_listing_neighbourhood_fixed)
    return _ordered_view(df, "dm_listing_neighbourhood_fixed", ["listing_neighbourhood", "month_year"])


@job
def mart_property_type(spark: SparkSession, source_dir: str) -> DataFrame:
    df = Layers(spark, source_dir).mart_property_type()
    return _ordered_view(df, "dm_property_type", ["property_type", "room_type", "accommodates", "month_start"])


@job
def mart_host_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    df = marts.mart_host_neighbourhood(layers.hosted_listings(), layers.dim_lga())
    return _ordered_view(df, "dm_host_neighbourhood", ["host_neighbourhood_lga", "year_month"])


@job
def mart_host_neighbourhood_fixed(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    df = marts.mart_host_neighbourhood_fixed(layers.hosted_listings(), layers.dim_lga(), layers.silver_lga_suburbs())
    return _ordered_view(df, "dm_host_neighbourhood_fixed", ["host_neighbourhood_lga", "year_month"])


@job
def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every layer into a fresh warehouse folder; returns the stored mart."""
    return warehouse.build_warehouse(_store(spark, "warehouse"), RawTables(spark, source_dir))


@job
def warehouse_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse and count what breaks each rule of its star schema."""
    store = _store(spark, "warehouse")
    warehouse.build_star(store, RawTables(spark, source_dir))
    return constraints.check_star(store)


@job
def build_bronze_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landing tables, copy them to the bronze layer and list its columns."""
    return bronze.build_bronze(_store(spark, "landing"), _store(spark, "bronze"), RawTables(spark, source_dir))


@job
def published_figure_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each neighbourhood's monthly figures after every delivery that changed them."""
    return revisions.published_figure_revisions(RawTables(spark, source_dir).listing_extracts)


# ------------------------------------------------------------------ questions


@job
def top_bottom_lga_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    mart = layers.mart_listing_neighbourhood()
    return questions.top_bottom_lga_demographics(mart, layers.dim_lga(), layers.silver_census_g01(), layers.silver_census_g02())


@job
def age_revenue_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return questions.age_revenue_correlation(layers.hosted_listings(), layers.dim_lga(), layers.silver_census_g02())


@job
def income_revenue_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return questions.income_revenue_correlation(layers.hosted_listings(), layers.dim_lga(), layers.silver_census_g02())


@job
def rent_vs_revenue_by_lga(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return questions.rent_vs_revenue_by_lga(layers.hosted_listings(), layers.dim_lga(), layers.silver_census_g02())


@job
def best_listing_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.best_listing_type(Layers(spark, source_dir).hosted_listings())


@job
def host_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return questions.host_concentration(layers.hosted_listings(), layers.dim_lga())


@job
def host_concentration_fixed(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return questions.host_concentration_fixed(layers.hosted_listings(), layers.dim_lga())


@job
def mortgage_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return questions.mortgage_coverage(layers.landing_listings(), layers.landing_lga_suburbs(), layers.landing_census_g02())


@job
def mortgage_coverage_fixed(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return questions.mortgage_coverage_fixed(
        layers.silver_listings(), layers.silver_lga_suburbs(), layers.dim_lga(), layers.silver_census_g02()
    )


@job
def lga_listing_density(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return questions.lga_listing_density(layers.silver_listings(), layers.dim_lga(), layers.silver_census_g01())


# ------------------------------------------------------------------ activity reports


def _silver_report(fn):
    """A job running a silver-listings report over the raw tables."""

    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(Layers(spark, source_dir).silver_listings())

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return job(run)


listing_lifecycle = _silver_report(activity.listing_lifecycle)
monthly_listing_churn = _silver_report(activity.monthly_listing_churn)
superhost_transitions = _silver_report(activity.superhost_transitions)
listing_price_changes = _silver_report(activity.listing_price_changes)
top_listings_by_revenue = _silver_report(activity.top_listings_by_revenue)
host_portfolio = _silver_report(activity.host_portfolio)
neighbourhood_host_concentration = _silver_report(activity.neighbourhood_host_concentration)
occupancy_by_room_type = _silver_report(activity.occupancy_by_room_type)
price_outliers = _silver_report(activity.price_outliers)
rolling_three_month_revenue = _silver_report(activity.rolling_three_month_revenue)
review_score_summary = _silver_report(activity.review_score_summary)
host_tenure_cohorts = _silver_report(activity.host_tenure_cohorts)
approx_distinct_listings_by_month = _silver_report(activity.approx_distinct_listings_by_month)
approx_price_quantiles = _silver_report(activity.approx_price_quantiles)


# ------------------------------------------------------------------ census and geography


@job
def census_counts_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return census.census_counts_long(Layers(spark, source_dir).silver_census_g01())


@job
def lga_age_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return census.lga_age_distribution(layers.silver_census_g01(), layers.silver_lga_codes())


@job
def census_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return census.census_coverage_gaps(layers.silver_lga_codes(), layers.silver_census_g01(), layers.silver_census_g02())


@job
def suburb_mapping_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return census.suburb_mapping_conflicts(Layers(spark, source_dir).silver_lga_suburbs())


@job
def unmatched_listing_neighbourhoods(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return census.unmatched_listing_neighbourhoods(layers.silver_listings(), layers.silver_lga_codes())


@job
def unmapped_host_neighbourhoods(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return census.unmapped_host_neighbourhoods(layers.silver_listings(), layers.silver_lga_suburbs(), layers.silver_lga_codes())


# ------------------------------------------------------------------ delivery audits


@job
def normalize_extract_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.normalize_extract_headers(RawTables(spark, source_dir).extract_files)


@job
def extract_cell_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.cell_violations(RawTables(spark, source_dir).listing_extracts)


@job
def duplicate_scrape_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_scrape_rows(Layers(spark, source_dir).landing_listings())


@job
def late_scrape_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.late_scrape_rows(Layers(spark, source_dir).landing_listings())


@job
def extract_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.extract_null_profile(RawTables(spark, source_dir).listing_extracts)


@job
def delivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.delivery_audit(RawTables(spark, source_dir).listing_extracts)


@job
def snapshot_hosts_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host snapshot after a second check-strategy run on later data."""
    s = Layers(spark, source_dir).silver_listings()
    return _stored(spark, "snapshot_hosts_rerun", star.snapshot_hosts_rerun(s))


@job
def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells and rows each delivery sends to the quarantine, per column and reason."""
    return audits.quarantine_summary(RawTables(spark, source_dir).listing_extracts)


@job
def extract_header_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and unknown header columns of each delivery."""
    return audits.extract_header_drift(audits.normalize_extract_headers(RawTables(spark, source_dir).extract_files))
