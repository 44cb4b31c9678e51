"""DuckDB reference SQL for the published results, used to test the Spark jobs.

Each query's SQL lives beside its Spark code as a ``*_SQL`` constant. This
module prefixes the shared layer views (landing, silver, star schema) as CTEs,
so every statement runs over the raw tables registered under their names:
``listing_extracts``, ``extract_files``, ``census_g01``, ``census_g02``,
``lga_codes`` and ``lga_suburbs``.
"""

from __future__ import annotations

from roost.plans import activity, audits, census, host_history, landing, loads, marts, prices, questions, silver, star

# Shared views in dependency order.
LAYER_SQL: list[tuple[str, str]] = [
    ("landing_cells", landing.LANDING_CELLS_SQL),
    ("landing_listings", landing.LANDING_LISTINGS_SQL),
    ("all_delivery_cells", landing.ALL_DELIVERY_CELLS_SQL),
    ("all_delivery_listings", landing.ALL_DELIVERY_LISTINGS_SQL),
    ("landing_census_g01", landing.LANDING_CENSUS_G01_SQL),
    ("landing_census_g02", landing.LANDING_CENSUS_G02_SQL),
    ("landing_lga_codes", landing.LANDING_LGA_CODES_SQL),
    ("landing_lga_suburbs", landing.LANDING_LGA_SUBURBS_SQL),
    ("silver_listings", silver.SILVER_LISTINGS_SQL),
    ("silver_census_g01", silver.SILVER_CENSUS_G01_SQL),
    ("silver_census_g02", silver.SILVER_CENSUS_G02_SQL),
    ("silver_lga_codes", silver.SILVER_LGA_CODES_SQL),
    ("silver_lga_suburbs", silver.SILVER_LGA_SUBURBS_SQL),
    ("dim_lga", star.DIM_LGA_SQL),
    ("snapshot_hosts", star.SNAPSHOT_HOSTS_SQL),
    ("snapshot_properties", star.SNAPSHOT_PROPERTIES_SQL),
    ("snapshot_room_types", star.SNAPSHOT_ROOM_TYPES_SQL),
    ("dim_host", star.DIM_HOST_SQL),
    ("dim_property", star.DIM_PROPERTY_SQL),
    ("dim_room_type", star.DIM_ROOM_TYPE_SQL),
    ("current_hosts", star.CURRENT_HOSTS_SQL),
    ("fact_with_host", star.LISTINGS_WITH_HOST_SQL),
    ("fact_listing", "SELECT * FROM fact_with_host"),
    ("host_observations", host_history.HOST_OBSERVATIONS_SQL),
    ("host_history_compact", host_history.HOST_HISTORY_COMPACT_SQL),
    ("normalized_headers", audits.NORMALIZE_EXTRACT_HEADERS_SQL),
]

_LANDING = "SELECT * FROM landing_listings"

# Query name to its final statement over the layer views.
QUERY_SQL: dict[str, str] = {
    "ingest_listing_extracts": _LANDING,
    "append_monthly_extracts": _LANDING,
    "reload_months": _LANDING,
    "stream_monthly_extracts": _LANDING,
    "load_initial_extracts": "SELECT * FROM landing_listings WHERE file_name = '05_2020.csv'",
    "ingest_census_g02": "SELECT * FROM landing_census_g02",
    "ingest_lga_codes": "SELECT * FROM landing_lga_codes",
    "ingest_lga_suburbs": "SELECT * FROM landing_lga_suburbs",
    "check_lga_code_key": landing.CHECK_LGA_CODE_KEY_SQL,
    "extract_cell_violations": landing.EXTRACT_CELL_VIOLATIONS_SQL,
    "upsert_listing_scrapes": loads.UPSERT_LISTING_SCRAPES_SQL,
    "silver_listings": "SELECT * FROM silver_listings",
    "silver_census_g02": "SELECT * FROM silver_census_g02",
    "silver_lga_codes": "SELECT * FROM silver_lga_codes",
    "silver_lga_suburbs": "SELECT * FROM silver_lga_suburbs",
    "snapshot_hosts": "SELECT * FROM snapshot_hosts",
    "snapshot_properties": "SELECT * FROM snapshot_properties",
    "snapshot_room_types": "SELECT * FROM snapshot_room_types",
    "dim_host": "SELECT * FROM dim_host",
    "dim_property": "SELECT * FROM dim_property",
    "dim_room_type": "SELECT * FROM dim_room_type",
    "dim_lga": "SELECT * FROM dim_lga",
    "mart_host_neighbourhood": marts.MART_HOST_NEIGHBOURHOOD_SQL,
    "mart_host_neighbourhood_fixed": marts.MART_HOST_NEIGHBOURHOOD_FIXED_SQL,
    "age_revenue_correlation": questions.AGE_REVENUE_CORRELATION_SQL,
    "income_revenue_correlation": questions.INCOME_REVENUE_CORRELATION_SQL,
    "rent_vs_revenue_by_lga": questions.RENT_VS_REVENUE_BY_LGA_SQL,
    "mortgage_coverage_fixed": questions.MORTGAGE_COVERAGE_FIXED_SQL,
    "lga_listing_density": questions.LGA_LISTING_DENSITY_SQL,
    "listing_lifecycle": activity.LISTING_LIFECYCLE_SQL,
    "monthly_listing_churn": activity.MONTHLY_LISTING_CHURN_SQL,
    "superhost_transitions": activity.SUPERHOST_TRANSITIONS_SQL,
    "listing_price_changes": activity.LISTING_PRICE_CHANGES_SQL,
    "top_listings_by_revenue": activity.TOP_LISTINGS_BY_REVENUE_SQL,
    "host_portfolio": activity.HOST_PORTFOLIO_SQL,
    "occupancy_by_room_type": activity.OCCUPANCY_BY_ROOM_TYPE_SQL,
    "price_outliers": activity.PRICE_OUTLIERS_SQL,
    "rolling_three_month_revenue": activity.ROLLING_THREE_MONTH_REVENUE_SQL,
    "review_score_summary": activity.REVIEW_SCORE_SUMMARY_SQL,
    "host_tenure_cohorts": activity.HOST_TENURE_COHORTS_SQL,
    "census_counts_long": census.CENSUS_COUNTS_LONG_SQL,
    "lga_age_distribution": census.LGA_AGE_DISTRIBUTION_SQL,
    "census_coverage_gaps": census.CENSUS_COVERAGE_GAPS_SQL,
    "suburb_mapping_conflicts": census.SUBURB_MAPPING_CONFLICTS_SQL,
    "unmatched_listing_neighbourhoods": census.UNMATCHED_LISTING_NEIGHBOURHOODS_SQL,
    "unmapped_host_neighbourhoods": census.UNMAPPED_HOST_NEIGHBOURHOODS_SQL,
    "normalize_extract_headers": audits.NORMALIZE_EXTRACT_HEADERS_SQL,
    "delivery_audit": audits.DELIVERY_AUDIT_SQL,
    "duplicate_scrape_rows": audits.DUPLICATE_SCRAPE_ROWS_SQL,
    "late_scrape_rows": audits.LATE_SCRAPE_ROWS_SQL,
    "extract_null_profile": audits.EXTRACT_NULL_PROFILE_SQL,
    "dedupe_listing_scrapes": audits.DEDUPE_LISTING_SCRAPES_SQL,
    "host_history_compact": "SELECT * FROM host_history_compact",
    "replay_host_history": "SELECT * FROM host_history_compact",
    "scd2_merge_hosts": "SELECT * FROM host_history_compact",
    "stream_host_history": "SELECT * FROM host_history_compact",
    "matched_price_index": prices.MATCHED_PRICE_INDEX_SQL,
    "fact_listing_as_of": host_history.FACT_LISTING_AS_OF_SQL,
    "quarantine_summary": audits.QUARANTINE_SUMMARY_SQL,
    "extract_header_drift": audits.EXTRACT_HEADER_DRIFT_SQL,
}


def full_sql(statement: str) -> str:
    """Prefix the layer views as CTEs to a statement (which may have its own WITH)."""
    ctes = ",\n".join(f"{name} AS (\n{body.strip()}\n)" for name, body in LAYER_SQL)
    body = statement.strip()
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def reference_queries() -> dict[str, str]:
    """Complete DuckDB statements keyed by query name."""
    return {name: full_sql(sql) for name, sql in QUERY_SQL.items()}
