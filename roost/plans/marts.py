"""Monthly marts over the listing fact and the current hosts.

Input of every mart: fact rows with the ``host_id`` of the current host version
(null when the host has none). Marts that count superhosts take the hosts of
their groups as a table of its own, so that a host's status is looked up once per
group and not for each of its listings. "Active" means
``has_availability``; stay nights are ``30 - availability_30`` and revenue is
stay nights times price.

The listing-neighbourhood and property-type marts deliberately define similar
measures differently (distinct listings versus rows, stays of all versus active
rows); each mart keeps its own measure list.

Scale: the aggregates are exact and partial (map-side) for sums, counts, min and
max. Distinct counts are planned by Catalyst as (group, value) partial
aggregates, which spread a hot neighbourhood over many tasks. The exact median
keeps one counter per distinct price of a group. Month-over-month windows run
on the aggregated rows (one per group and month).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roost.functions.cleaning import name_key
from roost.functions.measures import (
    as_double,
    estimated_revenue,
    mean_of,
    median_of_money,
    month_label,
    month_start,
    pct_change,
    pct_change_truncated,
    ratio_or_zero,
    round_percent,
    stay_nights,
)
from roost.operators.joins import join_on_names, null_safe_join

MART_LISTING_NEIGHBOURHOOD_COLUMNS = [
    "listing_neighbourhood",
    "month_year",
    "active_listings_rate",
    "min_price",
    "max_price",
    "median_price",
    "avg_price",
    "distinct_hosts",
    "superhost_rate",
    "avg_review_score",
    "pct_change_active_listings",
    "pct_change_inactive_listings",
    "total_stays",
    "avg_estimated_revenue_per_active_listing",
]
PROPERTY_KEYS = ["property_type", "room_type", "accommodates", "month_start"]


def _distinct(key: str, condition: str = "true") -> Column:
    """Distinct keys among rows that meet a condition; conditions on one key share its copy of the rows."""
    return F.expr(f"count(DISTINCT {key}) FILTER (WHERE {condition})")


def _host_counts() -> dict[str, Column]:
    return {"distinct_hosts": _distinct("host_id"), "superhosts": _distinct("host_id", "host_is_superhost")}


def neighbourhood_hosts(listings: DataFrame) -> DataFrame:
    """The hosts with listings in each neighbourhood and month, without their status."""
    return listings.select("listing_neighbourhood", month_start(F.col("scraped_date")).alias("scraped_date"), "host_id").distinct()


def listing_neighbourhood_aggregates(listings: DataFrame) -> DataFrame:
    """Counts, prices and revenue of each neighbourhood and month, without its hosts.

    Prices, scores and revenue describe available listings only, so their columns are blanked
    elsewhere before grouping; stays are counted over all.
    """
    offered = {"offered_price": F.col("price"), "offered_score": F.col("review_scores_rating")}
    rows = listings.select(
        "listing_neighbourhood",
        month_label(F.col("scraped_date")).alias("month_year"),
        "listing_id",
        "has_availability",
        stay_nights(F.col("availability_30")).alias("nights"),
        *[F.when(F.col("has_availability"), value).alias(name) for name, value in offered.items()],
    )
    price = F.col("offered_price")
    counts = {
        "total_listings": _distinct("listing_id"),
        "active_listings": _distinct("listing_id", "has_availability"),
        "inactive_listings": _distinct("listing_id", "NOT has_availability"),
        "total_stays": F.sum("nights").cast("bigint"),
    }
    money = {
        "min_price": F.min(price),
        "median_price": median_of_money(price),
        "avg_price": mean_of(price),
        "max_price": F.max(price),
        "avg_estimated_revenue_per_active_listing": mean_of(F.col("nights") * price),
        "avg_review_score": mean_of(F.col("offered_score")),
    }
    measures = [measure.alias(name) for name, measure in (counts | money).items()]
    return rows.groupBy("listing_neighbourhood", "month_year").agg(*measures)


def mart_listing_neighbourhood(listings: DataFrame, hosts: DataFrame | None = None, truncated_changes: bool = True) -> DataFrame:
    """Monthly measures per listing neighbourhood.

    ``hosts`` has the hosts seen in each neighbourhood with ``scraped_date`` and
    ``host_is_superhost``; by default the listings themselves say so.
    Rates are rounded to 2 decimals, half away from zero. Percentage changes of
    distinct active and inactive listings compare with the previous present
    month (a null month sorts last); by default the two counts are divided as
    integers before scaling, so changes under 100% read as 0. With
    ``truncated_changes=False`` the true percentage, rounded to 2 decimals.
    """
    keys = ["listing_neighbourhood", "month_year"]
    seen = (listings if hosts is None else hosts).withColumn("month_year", month_label(F.col("scraped_date")))
    counts = seen.groupBy(*keys).agg(*[count.alias(name) for name, count in _host_counts().items()])
    return listing_neighbourhood_report(null_safe_join(listing_neighbourhood_aggregates(listings), counts, keys), truncated_changes)


def listing_neighbourhood_report(agg: DataFrame, truncated_changes: bool = True) -> DataFrame:
    """The mart's rates and changes from the aggregates of each neighbourhood and month."""
    w = Window.partitionBy("listing_neighbourhood").orderBy(F.col("month_year").asc_nulls_last())
    prev_active = F.lag("active_listings").over(w)
    prev_inactive = F.lag("inactive_listings").over(w)
    if truncated_changes:
        change_active = pct_change_truncated(F.col("active_listings"), prev_active)
        change_inactive = pct_change_truncated(F.col("inactive_listings"), prev_inactive)
    else:
        change_active = round_percent(F.col("active_listings") - prev_active, prev_active)
        change_inactive = round_percent(F.col("inactive_listings") - prev_inactive, prev_inactive)
    return agg.select(
        "listing_neighbourhood",
        "month_year",
        round_percent(F.col("active_listings"), F.col("total_listings")).alias("active_listings_rate"),
        "min_price",
        "max_price",
        "median_price",
        "avg_price",
        "distinct_hosts",
        round_percent(F.col("superhosts"), F.col("distinct_hosts")).alias("superhost_rate"),
        "avg_review_score",
        change_active.alias("pct_change_active_listings"),
        change_inactive.alias("pct_change_inactive_listings"),
        "total_stays",
        "avg_estimated_revenue_per_active_listing",
    )


def mart_listing_neighbourhood_fixed(listings: DataFrame, hosts: DataFrame | None = None) -> DataFrame:
    """The listing-neighbourhood mart with true percentage changes."""
    return mart_listing_neighbourhood(listings, hosts, truncated_changes=False)


def property_type_hosts(listings: DataFrame, *status: str) -> DataFrame:
    """Active rows of each host per property type, room type, capacity and month."""
    rows = listings.withColumn("month_start", month_start(F.col("scraped_date")))
    return rows.groupBy(*PROPERTY_KEYS, "host_id", *status).agg(F.count_if("has_availability").alias("active_rows"))


def mart_property_type(listings: DataFrame, hosts: DataFrame | None = None) -> DataFrame:
    """Monthly measures per property type, room type and capacity, row based.

    ``hosts`` has the rows of ``property_type_hosts`` with ``host_is_superhost``; by default the
    listings themselves say so.
    ``superhost_rate`` divides active superhost rows by distinct hosts of all
    rows and can exceed 100; rates and changes are unrounded doubles.
    """
    active = F.col("has_availability")
    price_if_active = F.when(active, F.col("price"))
    per_host = property_type_hosts(listings, "host_is_superhost") if hosts is None else hosts
    host_counts = per_host.groupBy(*PROPERTY_KEYS).agg(
        F.count(F.when(F.col("active_rows") > 0, F.col("host_id"))).alias("distinct_hosts"),
        F.count("host_id").alias("all_hosts"),
        F.coalesce(F.sum(F.when(F.col("host_is_superhost"), F.col("active_rows"))), F.lit(0)).alias("superhost_rows"),
    )
    measures = (
        listings.withColumn("month_start", month_start(F.col("scraped_date")))
        .groupBy(*PROPERTY_KEYS)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(active).alias("a"),
            F.min(price_if_active).alias("min_price"),
            F.max(price_if_active).alias("max_price"),
            median_of_money(price_if_active).alias("median_price"),
            mean_of(price_if_active).alias("avg_price"),
            mean_of(F.when(active, F.col("review_scores_rating"))).alias("avg_review_score"),
            F.sum(F.when(active, stay_nights(F.col("availability_30"))).otherwise(0)).cast("bigint").alias("total_stays"),
            F.sum(F.when(active, estimated_revenue(F.col("price"), F.col("availability_30")))).alias("revenue"),
        )
    )
    agg = null_safe_join(measures, host_counts, PROPERTY_KEYS)
    w = Window.partitionBy("property_type", "room_type", "accommodates").orderBy(F.col("month_start").asc_nulls_last())
    inactive = F.col("n") - F.col("a")
    return agg.select(
        "property_type",
        "room_type",
        "accommodates",
        "month_start",
        (as_double(F.col("a")) / as_double(F.col("n")) * F.lit(100.0)).alias("active_listing_rate"),
        "min_price",
        "max_price",
        "median_price",
        "avg_price",
        "distinct_hosts",
        ratio_or_zero(F.col("superhost_rows"), F.col("all_hosts")).alias("__sh"),
        "avg_review_score",
        pct_change(F.col("a"), F.lag("a").over(w)).alias("pct_change_active"),
        pct_change(inactive, F.lag(inactive).over(w)).alias("pct_change_inactive"),
        "total_stays",
        F.when(F.col("a") == 0, F.lit(0.0)).otherwise(as_double(F.coalesce(F.col("revenue"), F.lit(0))) / as_double(F.col("a"))).alias(
            "avg_estimated_revenue_per_active_listing"
        ),
    ).select(
        "property_type",
        "room_type",
        "accommodates",
        "month_start",
        "active_listing_rate",
        "min_price",
        "max_price",
        "median_price",
        "avg_price",
        "distinct_hosts",
        (F.col("__sh") * F.lit(100.0)).alias("superhost_rate"),
        "avg_review_score",
        "pct_change_active",
        "pct_change_inactive",
        "total_stays",
        "avg_estimated_revenue_per_active_listing",
    )


def _host_neighbourhood_measures(rows: DataFrame) -> DataFrame:
    active = F.col("has_availability")
    agg = (
        rows.withColumn("year_month", month_label(F.col("scraped_date")))
        .groupBy("host_neighbourhood_lga", "year_month")
        .agg(
            F.count_distinct("host_id").alias("distinct_hosts"),
            F.sum(F.when(active, estimated_revenue(F.col("price"), F.col("availability_30")))).alias("revenue"),
            F.count_if(active).alias("active_rows"),
        )
    )
    r = F.coalesce(F.col("revenue"), F.lit(0))
    return agg.select(
        "host_neighbourhood_lga",
        "year_month",
        "distinct_hosts",
        ratio_or_zero(r, F.col("active_rows")).alias("estimated_revenue_per_active_listing"),
        ratio_or_zero(r, F.col("distinct_hosts")).alias("estimated_revenue_per_host"),
    )


def mart_host_neighbourhood(enriched: DataFrame, lgas: DataFrame) -> DataFrame:
    """Monthly hosts and revenue per host LGA, matching the host neighbourhood
    directly to LGA names; suburbs not named after an LGA group as null."""
    lga_names = lgas.select(F.col("lga_name").alias("host_neighbourhood_lga"))
    rows = join_on_names(enriched, lga_names, "host_neighbourhood", "host_neighbourhood_lga", "left")
    return _host_neighbourhood_measures(rows)


def resolve_suburbs(df: DataFrame, col: str, suburbs: DataFrame, out_col: str) -> DataFrame:
    """Add ``out_col``: the LGA name key of a suburb named in ``col`` (the smallest
    lower-cased name if several), else the column's own name key."""
    mapping = suburbs.groupBy(name_key(F.col("suburb_name")).alias("__suburb_key")).agg(
        F.min(name_key(F.col("lga_name"))).alias("__mapped_lga")
    )
    keyed = df.withColumn("__suburb_key", name_key(F.col(col)))
    from roost.operators.joins import lookup_join

    j = lookup_join(keyed, mapping, "__suburb_key", "left")
    return j.withColumn(out_col, F.coalesce(F.col("__mapped_lga"), F.col("__suburb_key"))).drop("__suburb_key", "__mapped_lga")


def mart_host_neighbourhood_fixed(enriched: DataFrame, lgas: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Monthly hosts and revenue per host LGA, resolving host suburbs through the
    suburb mapping before matching LGA names."""
    resolved = resolve_suburbs(enriched, "host_neighbourhood", suburbs, "__lga_key")
    lga_names = lgas.select(F.col("lga_name").alias("host_neighbourhood_lga"))
    rows = join_on_names(resolved, lga_names, "__lga_key", "host_neighbourhood_lga", "left")
    return _host_neighbourhood_measures(rows)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over ``fact_with_host`` (fact rows with the current host's id and
# superhost flag). Rounding to 2 decimals of 100 * n / d uses integer arithmetic.


def _host_neighbourhood_sql(rows: str) -> str:
    return f"""
WITH rows AS ({rows}),
agg AS (
  SELECT host_neighbourhood_lga, strftime(scraped_date, '%Y-%m') AS year_month,
         count(DISTINCT host_id) AS distinct_hosts,
         coalesce(sum((30 - availability_30) * price) FILTER (WHERE has_availability), 0) AS revenue,
         count(*) FILTER (WHERE has_availability) AS active_rows
  FROM rows GROUP BY 1, 2
)
SELECT host_neighbourhood_lga, year_month, distinct_hosts,
       CASE WHEN active_rows = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / CAST(active_rows AS DOUBLE) END
         AS estimated_revenue_per_active_listing,
       CASE WHEN distinct_hosts = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / CAST(distinct_hosts AS DOUBLE) END
         AS estimated_revenue_per_host
FROM agg
"""


MART_HOST_NEIGHBOURHOOD_SQL = _host_neighbourhood_sql(
    """SELECT f.*, l.lga_name AS host_neighbourhood_lga FROM fact_with_host f
       LEFT JOIN dim_lga l ON lower(trim(f.host_neighbourhood, ' ')) = lower(trim(l.lga_name, ' '))"""
)

MART_HOST_NEIGHBOURHOOD_FIXED_SQL = _host_neighbourhood_sql(
    """SELECT f.*, l.lga_name AS host_neighbourhood_lga
       FROM (SELECT f.*, coalesce(m.lga_key, lower(trim(f.host_neighbourhood, ' '))) AS resolved
             FROM fact_with_host f
             LEFT JOIN (SELECT lower(trim(suburb_name, ' ')) AS suburb_key, min(lower(trim(lga_name, ' '))) AS lga_key
                        FROM silver_lga_suburbs GROUP BY 1) m
                    ON lower(trim(f.host_neighbourhood, ' ')) = m.suburb_key) f
       LEFT JOIN dim_lga l ON f.resolved = lower(trim(l.lga_name, ' '))"""
)
