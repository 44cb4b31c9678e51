"""Listing and host activity reports over silver listings.

Common definitions: ``month`` is the first day of the scrape month (rows with a
null scrape date are ignored where a month is needed); active means
``has_availability``; stay nights are ``30 - availability_30``; revenue is stay
nights times price.

Scale: every report first reduces rows with partial aggregates to one row per
(listing or host, month) before any window, so windows see at most one row per
calendar month of a listing or host and a hot neighbourhood or host never
gathers its raw rows in one task. Ratios are computed from exact integer or
decimal totals with a single division, so results do not depend on the order
rows are summed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roost.functions.measures import (
    NIGHTS_PER_MONTH,
    as_double,
    estimated_revenue,
    mean_of,
    median_of_money,
    month_label,
    month_start,
    round_percent,
    stay_nights,
)
from roost.operators.joins import bounded_broadcast, null_safe_join
from roost.operators.ranking import top_k_per_group


def _revenue():
    return estimated_revenue(F.col("price"), F.col("availability_30"))


def _dated(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("scraped_date").isNotNull()).withColumn("month", month_start(F.col("scraped_date")))


def _cents(name: str):
    """Whole cents of a decimal(18,2) money column, for exact integer ratios."""
    return (F.col(name) * 100).cast("long")


def _month_index(c):
    return F.year(c) * 12 + F.month(c)


def listing_lifecycle(silver: DataFrame) -> DataFrame:
    """First and last month of each listing and the months it was seen or missing."""
    per = _dated(silver).groupBy("listing_id").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_distinct("month").cast("int").alias("months_seen"),
        F.count(F.lit(1)).alias("rows"),
    )
    span = _month_index(F.col("last_month")) - _month_index(F.col("first_month")) + 1
    return per.select(
        "listing_id", "first_month", "last_month", "months_seen", (span - F.col("months_seen")).cast("int").alias("months_missing"), "rows"
    )


def monthly_listing_churn(silver: DataFrame) -> DataFrame:
    """New, returning, continuing and churned listings per neighbourhood and month.

    Presence is reduced to one row per (neighbourhood, listing, month) before a
    window over each listing's months in a neighbourhood.
    """
    present = _dated(silver).select("listing_neighbourhood", "listing_id", "month").distinct()
    w = Window.partitionBy("listing_neighbourhood", "listing_id").orderBy("month")
    seq = present.withColumns({"__prev": F.lag("month").over(w), "__next": F.lead("month").over(w)})
    continuing = F.col("__prev") == F.add_months(F.col("month"), -1)
    counts = seq.groupBy("listing_neighbourhood", "month").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(F.col("__prev").isNull()).alias("new"),
        F.count_if(F.col("__prev").isNotNull() & ~continuing).alias("returning"),
        F.count_if(continuing).alias("continuing"),
    )
    gone = (
        seq.where(F.col("__next").isNull() | (F.col("__next") != F.add_months(F.col("month"), 1)))
        .groupBy("listing_neighbourhood", F.add_months(F.col("month"), 1).alias("month"))
        .agg(F.count(F.lit(1)).alias("churned"))
    )
    j = counts.join(gone, ["listing_neighbourhood", "month"], "left")
    return j.select(
        "listing_neighbourhood", "month", "present", "new", "returning", "continuing", F.coalesce("churned", F.lit(0)).alias("churned")
    )


def superhost_transitions(silver: DataFrame) -> DataFrame:
    """Hosts gaining or losing superhost status against their previous present month."""
    state = _dated(silver).groupBy("host_id", "month").agg(F.bool_or("host_is_superhost").alias("__state"))
    w = Window.partitionBy("host_id").orderBy("month")
    seq = state.withColumn("__prev", F.lag("__state").over(w))
    return seq.groupBy("month").agg(
        F.count("host_id").alias("hosts"),
        F.count_if(F.col("__state") & F.col("host_id").isNotNull()).alias("superhosts"),
        F.count_if(F.col("__state") & ~F.col("__prev")).alias("gained"),
        F.count_if(~F.col("__state") & F.col("__prev")).alias("lost"),
    )


def listing_price_changes(silver: DataFrame) -> DataFrame:
    """Every month-to-month change of a listing's nightly price.

    A listing's monthly price is that of its latest row in the month (highest
    price among ties); the change is against its previous present month.
    """
    monthly = _dated(silver).groupBy("listing_id", "month").agg(F.max(F.struct("scraped_date", "price")).alias("__last"))
    w = Window.partitionBy("listing_id").orderBy("month")
    seq = monthly.select(
        "listing_id",
        "month",
        F.lag("month").over(w).alias("previous_month"),
        F.lag("__last.price").over(w).alias("previous_price"),
        F.col("__last.price").alias("price"),
    )
    changed = seq.where(F.col("previous_price").isNotNull() & (F.col("price") != F.col("previous_price")))
    return changed.select(
        "listing_id",
        "month",
        "previous_month",
        "previous_price",
        "price",
        round_percent(_cents("price") - _cents("previous_price"), _cents("previous_price")).alias("change_pct"),
    )


def top_listings_by_revenue(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-earning listings per neighbourhood and month."""
    per_listing = (
        silver.where(F.col("has_availability"))
        .withColumn("month_year", month_label(F.col("scraped_date")))
        .groupBy("listing_neighbourhood", "month_year", "listing_id")
        .agg(F.sum(_revenue()).alias("__revenue"))
    )
    ranked = top_k_per_group(
        per_listing, ["listing_neighbourhood", "month_year"], [F.col("__revenue").desc(), F.col("listing_id").asc()], k
    )
    return ranked.select("listing_neighbourhood", "month_year", "rank", "listing_id", as_double(F.col("__revenue")).alias("revenue"))


def host_portfolio(silver: DataFrame) -> DataFrame:
    """Per host: listings, neighbourhoods, active months, revenue, first and last seen."""
    active = F.col("has_availability")
    return silver.groupBy("host_id").agg(
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct("listing_neighbourhood").alias("neighbourhoods"),
        F.count_distinct(F.when(active, month_start(F.col("scraped_date")))).alias("active_months"),
        as_double(F.coalesce(F.sum(F.when(active, _revenue())), F.lit(0))).alias("revenue"),
        F.min("scraped_date").alias("first_seen"),
        F.max("scraped_date").alias("last_seen"),
    )


def neighbourhood_host_concentration(silver: DataFrame) -> DataFrame:
    """Host count, largest host share and Herfindahl index per neighbourhood and month.

    Shares use integer listing counts; the index is the sum of squared counts
    divided once by the squared total, so it is exact up to one rounding.
    """
    pairs = (
        silver.withColumn("month_year", month_label(F.col("scraped_date")))
        .select("listing_neighbourhood", "month_year", "host_id", "listing_id")
        .distinct()
    )
    per_host = pairs.groupBy("listing_neighbourhood", "month_year", "host_id").agg(F.count(F.lit(1)).alias("__c"))
    hosts = per_host.groupBy("listing_neighbourhood", "month_year").agg(
        F.count("host_id").alias("hosts"),
        F.max("__c").alias("__top"),
        F.sum(F.col("__c") * F.col("__c")).alias("__sq"),
    )
    listings = pairs.groupBy("listing_neighbourhood", "month_year").agg(F.count_distinct("listing_id").alias("listings"))
    j = null_safe_join(hosts, listings, ["listing_neighbourhood", "month_year"])
    total = as_double(F.col("listings"))
    return j.select(
        "listing_neighbourhood",
        "month_year",
        "listings",
        "hosts",
        (as_double(F.col("__top")) / total).alias("top_host_share"),
        (as_double(F.col("__sq")) / (total * total)).alias("hhi"),
    )


def occupancy_by_room_type(silver: DataFrame) -> DataFrame:
    """Monthly occupancy and mean price of active rows per neighbourhood and room type."""
    rows = silver.where(F.col("has_availability")).withColumn("month_start", month_start(F.col("scraped_date")))
    agg = rows.groupBy("listing_neighbourhood", "room_type", "month_start").agg(
        F.count(F.lit(1)).alias("active_rows"),
        F.sum(stay_nights(F.col("availability_30"))).alias("__nights"),
        mean_of(F.col("price")).alias("avg_price"),
    )
    return agg.select(
        "listing_neighbourhood",
        "room_type",
        "month_start",
        "active_rows",
        (as_double(F.col("__nights")) / as_double(F.col("active_rows") * NIGHTS_PER_MONTH)).alias("occupancy_rate"),
        "avg_price",
    )


def price_outliers(silver: DataFrame, factor: int = 5) -> DataFrame:
    """Active priced rows more than ``factor`` times above or below their group median.

    The median per (neighbourhood, room type, month) is a small table bounded by
    geography and calendar; it is broadcast back to the rows after a size check.
    """
    rows = silver.where(F.col("has_availability") & (F.col("price") > 0)).withColumn(
        "month_year", month_label(F.col("scraped_date"))
    )
    keys = ["listing_neighbourhood", "room_type", "month_year"]
    medians = rows.groupBy(*keys).agg(median_of_money(F.col("price")).alias("group_median"))
    j = null_safe_join(rows, bounded_broadcast(medians), keys)
    p = as_double(F.col("price"))
    m = F.col("group_median")
    return j.where((p > m * factor) | (p < m / factor)).select(
        "listing_id", "scrape_id", "scraped_date", "listing_neighbourhood", "room_type", "month_year", "price", "group_median", (p / m).alias("ratio")
    )


def rolling_three_month_revenue(silver: DataFrame) -> DataFrame:
    """Monthly revenue per neighbourhood and the sum over it and the two preceding
    calendar months (absent months count 0)."""
    monthly = _dated(silver).groupBy("listing_neighbourhood", "month").agg(
        F.coalesce(F.sum(F.when(F.col("has_availability"), _revenue())), F.lit(0)).alias("__revenue")
    )
    w = Window.partitionBy("listing_neighbourhood").orderBy(_month_index(F.col("month"))).rangeBetween(-2, 0)
    return monthly.select(
        "listing_neighbourhood",
        "month",
        as_double(F.col("__revenue")).alias("revenue"),
        as_double(F.sum("__revenue").over(w)).alias("revenue_3m"),
    )


def review_score_summary(silver: DataFrame) -> DataFrame:
    """Monthly mean review scores per property type for reviewed rows."""
    rows = silver.where(F.col("number_of_reviews") > 0).withColumn("month_start", month_start(F.col("scraped_date")))
    scores = {
        "avg_rating": "review_scores_rating",
        "avg_accuracy": "review_scores_accuracy",
        "avg_cleanliness": "review_scores_cleanliness",
        "avg_checkin": "review_scores_checkin",
        "avg_communication": "review_scores_communication",
        "avg_value": "review_scores_value",
    }
    return rows.groupBy("property_type", "month_start").agg(
        F.count(F.lit(1)).alias("rows"), *[mean_of(F.col(src)).alias(name) for name, src in scores.items()]
    )


def host_tenure_cohorts(silver: DataFrame) -> DataFrame:
    """Hosts grouped by the year they started hosting."""
    active = F.col("has_availability")
    agg = silver.withColumn("cohort_year", F.year("host_since")).groupBy("cohort_year").agg(
        F.count_distinct("host_id").alias("hosts"),
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct(F.when(F.col("host_is_superhost"), F.col("host_id"))).alias("__superhosts"),
        mean_of(F.when(active, _revenue())).alias("avg_revenue"),
    )
    return agg.select(
        "cohort_year",
        "hosts",
        "listings",
        F.when(F.col("hosts") > 0, as_double(F.col("__superhosts")) / as_double(F.col("hosts"))).alias("superhost_share"),
        "avg_revenue",
    )


def approx_distinct_listings_by_month(silver: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact row counts with HyperLogLog estimates of distinct listings and hosts.

    DataSketches HLL sketches (``hll_sketch_agg``) keep small groups as exact
    coupon lists and switch to a dense sketch of 2^lg_config_k buckets as a
    group grows (relative error about 1.04 / sqrt(2^14), under 1%). Sketches
    merge map-side, so the cost does not depend on how many rows a
    neighbourhood holds.
    """
    def estimate(c: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_config_k))

    return (
        silver.withColumn("month_year", month_label(F.col("scraped_date")))
        .groupBy("listing_neighbourhood", "month_year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            estimate("listing_id").alias("approx_listings"),
            estimate("host_id").alias("approx_hosts"),
        )
    )


def approx_price_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile price of active priced rows.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    1/accuracy) and returns prices that occur in the group.
    """
    rows = silver.where(F.col("has_availability") & (F.col("price") > 0)).withColumn(
        "month_year", month_label(F.col("scraped_date"))
    )
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    agg = rows.groupBy("listing_neighbourhood", "month_year").agg(F.count(F.lit(1)).alias("rows"), q.alias("__q"))
    return agg.select(
        "listing_neighbourhood",
        "month_year",
        "rows",
        *[F.col("__q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p10", "p50", "p90"])],
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the ``silver_listings`` view.

_DATED = "(SELECT *, CAST(date_trunc('month', scraped_date) AS DATE) AS month FROM silver_listings WHERE scraped_date IS NOT NULL)"

LISTING_LIFECYCLE_SQL = f"""
SELECT listing_id, min(month) AS first_month, max(month) AS last_month, CAST(count(DISTINCT month) AS INTEGER) AS months_seen,
       CAST((year(max(month)) * 12 + month(max(month))) - (year(min(month)) * 12 + month(min(month))) + 1 - count(DISTINCT month) AS INTEGER)
         AS months_missing,
       count(*) AS rows
FROM {_DATED} GROUP BY listing_id
"""

MONTHLY_LISTING_CHURN_SQL = f"""
WITH present AS (SELECT DISTINCT listing_neighbourhood, listing_id, month FROM {_DATED}),
cur AS (
  SELECT p.listing_neighbourhood, p.month,
         EXISTS (SELECT 1 FROM present q WHERE q.listing_neighbourhood = p.listing_neighbourhood AND q.listing_id = p.listing_id
                 AND q.month = CAST(p.month - INTERVAL 1 MONTH AS DATE)) AS was_prev,
         EXISTS (SELECT 1 FROM present q WHERE q.listing_neighbourhood = p.listing_neighbourhood AND q.listing_id = p.listing_id
                 AND q.month < p.month) AS was_before
  FROM present p
),
counts AS (
  SELECT listing_neighbourhood, month, count(*) AS present,
         count(*) FILTER (WHERE NOT was_before) AS new,
         count(*) FILTER (WHERE was_before AND NOT was_prev) AS returning,
         count(*) FILTER (WHERE was_prev) AS continuing
  FROM cur GROUP BY 1, 2
),
gone AS (
  SELECT p.listing_neighbourhood, CAST(p.month + INTERVAL 1 MONTH AS DATE) AS month, count(*) AS churned
  FROM present p
  WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.listing_neighbourhood = p.listing_neighbourhood AND q.listing_id = p.listing_id
                    AND q.month = CAST(p.month + INTERVAL 1 MONTH AS DATE))
  GROUP BY 1, 2
)
SELECT c.listing_neighbourhood, c.month, c.present, c.new, c.returning, c.continuing, coalesce(g.churned, 0) AS churned
FROM counts c LEFT JOIN gone g ON c.listing_neighbourhood = g.listing_neighbourhood AND c.month = g.month
"""

SUPERHOST_TRANSITIONS_SQL = f"""
WITH state AS (SELECT host_id, month, bool_or(host_is_superhost) AS s FROM {_DATED} GROUP BY 1, 2),
seq AS (SELECT *, lag(s) OVER (PARTITION BY host_id ORDER BY month) AS prev FROM state)
SELECT month, count(host_id) AS hosts, count(*) FILTER (WHERE s AND host_id IS NOT NULL) AS superhosts,
       count(*) FILTER (WHERE s AND NOT prev) AS gained, count(*) FILTER (WHERE NOT s AND prev) AS lost
FROM seq GROUP BY month
"""

LISTING_PRICE_CHANGES_SQL = f"""
WITH monthly AS (
  SELECT listing_id, month, price FROM (
    SELECT listing_id, month, price, row_number() OVER (PARTITION BY listing_id, month ORDER BY scraped_date DESC, price DESC) AS rn
    FROM {_DATED}) WHERE rn = 1
),
seq AS (
  SELECT listing_id, month, lag(month) OVER w AS previous_month, lag(price) OVER w AS previous_price, price
  FROM monthly WINDOW w AS (PARTITION BY listing_id ORDER BY month)
)
SELECT listing_id, month, previous_month, previous_price, price,
       CASE WHEN previous_price <> 0 THEN
         CAST(sign(CAST(price * 100 AS BIGINT) - CAST(previous_price * 100 AS BIGINT))
              * ((abs(CAST(price * 100 AS BIGINT) - CAST(previous_price * 100 AS BIGINT)) * 20000 + CAST(previous_price * 100 AS BIGINT))
                 // (2 * CAST(previous_price * 100 AS BIGINT))) AS DOUBLE) / 100 END AS change_pct
FROM seq WHERE previous_price IS NOT NULL AND price <> previous_price
"""

TOP_LISTINGS_BY_REVENUE_SQL = """
WITH per AS (
  SELECT listing_neighbourhood, strftime(scraped_date, '%Y-%m') AS month_year, listing_id,
         sum((30 - availability_30) * price) AS revenue
  FROM silver_listings WHERE has_availability GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY listing_neighbourhood, month_year ORDER BY revenue DESC, listing_id) AS INTEGER) AS rank
  FROM per
)
SELECT listing_neighbourhood, month_year, rank, listing_id, CAST(revenue AS DOUBLE) AS revenue FROM ranked WHERE rank <= 10
"""

HOST_PORTFOLIO_SQL = """
SELECT host_id, count(DISTINCT listing_id) AS listings, count(DISTINCT listing_neighbourhood) AS neighbourhoods,
       count(DISTINCT CASE WHEN has_availability THEN CAST(date_trunc('month', scraped_date) AS DATE) END) AS active_months,
       CAST(coalesce(sum((30 - availability_30) * price) FILTER (WHERE has_availability), 0) AS DOUBLE) AS revenue,
       min(scraped_date) AS first_seen, max(scraped_date) AS last_seen
FROM silver_listings GROUP BY host_id
"""

NEIGHBOURHOOD_HOST_CONCENTRATION_SQL = """
WITH pairs AS (
  SELECT DISTINCT listing_neighbourhood, strftime(scraped_date, '%Y-%m') AS month_year, host_id, listing_id FROM silver_listings
),
per_host AS (SELECT listing_neighbourhood, month_year, host_id, count(*) AS c FROM pairs GROUP BY 1, 2, 3),
hosts AS (
  SELECT listing_neighbourhood, month_year, count(host_id) AS hosts, max(c) AS top, sum(c * c) AS sq
  FROM per_host GROUP BY 1, 2
),
listings AS (SELECT listing_neighbourhood, month_year, count(DISTINCT listing_id) AS listings FROM pairs GROUP BY 1, 2)
SELECT h.listing_neighbourhood, h.month_year, l.listings, h.hosts,
       CAST(h.top AS DOUBLE) / CAST(l.listings AS DOUBLE) AS top_host_share,
       CAST(h.sq AS DOUBLE) / (CAST(l.listings AS DOUBLE) * CAST(l.listings AS DOUBLE)) AS hhi
FROM hosts h JOIN listings l
  ON h.listing_neighbourhood = l.listing_neighbourhood AND h.month_year IS NOT DISTINCT FROM l.month_year
"""

OCCUPANCY_BY_ROOM_TYPE_SQL = """
SELECT listing_neighbourhood, room_type, CAST(date_trunc('month', scraped_date) AS DATE) AS month_start,
       count(*) AS active_rows,
       CAST(sum(30 - availability_30) AS DOUBLE) / CAST(30 * count(*) AS DOUBLE) AS occupancy_rate,
       CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
FROM silver_listings WHERE has_availability GROUP BY 1, 2, 3
"""

PRICE_OUTLIERS_SQL = """
WITH rows AS (SELECT *, strftime(scraped_date, '%Y-%m') AS month_year FROM silver_listings WHERE has_availability AND price > 0),
med AS (
  SELECT listing_neighbourhood, room_type, month_year,
         CAST(quantile_cont(CAST(price * 100 AS BIGINT), 0.5) AS DOUBLE) / 100.0 AS group_median
  FROM rows GROUP BY 1, 2, 3
)
SELECT r.listing_id, r.scrape_id, r.scraped_date, r.listing_neighbourhood, r.room_type, r.month_year, r.price, m.group_median,
       CAST(r.price AS DOUBLE) / m.group_median AS ratio
FROM rows r JOIN med m ON r.listing_neighbourhood = m.listing_neighbourhood AND r.room_type = m.room_type
  AND r.month_year IS NOT DISTINCT FROM m.month_year
WHERE CAST(r.price AS DOUBLE) > m.group_median * 5 OR CAST(r.price AS DOUBLE) < m.group_median / 5
"""

ROLLING_THREE_MONTH_REVENUE_SQL = f"""
WITH monthly AS (
  SELECT listing_neighbourhood, month, coalesce(sum((30 - availability_30) * price) FILTER (WHERE has_availability), 0) AS revenue
  FROM {_DATED} GROUP BY 1, 2
)
SELECT m.listing_neighbourhood, m.month, CAST(m.revenue AS DOUBLE) AS revenue,
       CAST((SELECT sum(p.revenue) FROM monthly p WHERE p.listing_neighbourhood = m.listing_neighbourhood
             AND p.month BETWEEN CAST(m.month - INTERVAL 2 MONTH AS DATE) AND m.month) AS DOUBLE) AS revenue_3m
FROM monthly m
"""

REVIEW_SCORE_SUMMARY_SQL = """
SELECT property_type, CAST(date_trunc('month', scraped_date) AS DATE) AS month_start, count(*) AS rows,
""" + ",\n".join(
    f"       CAST(sum({src}) AS DOUBLE) / count({src}) AS {name}"
    for name, src in [
        ("avg_rating", "review_scores_rating"),
        ("avg_accuracy", "review_scores_accuracy"),
        ("avg_cleanliness", "review_scores_cleanliness"),
        ("avg_checkin", "review_scores_checkin"),
        ("avg_communication", "review_scores_communication"),
        ("avg_value", "review_scores_value"),
    ]
) + """
FROM silver_listings WHERE number_of_reviews > 0 GROUP BY 1, 2
"""

HOST_TENURE_COHORTS_SQL = """
SELECT CAST(year(host_since) AS INTEGER) AS cohort_year, count(DISTINCT host_id) AS hosts, count(DISTINCT listing_id) AS listings,
       CASE WHEN count(DISTINCT host_id) > 0 THEN
         CAST(count(DISTINCT CASE WHEN host_is_superhost THEN host_id END) AS DOUBLE) / CAST(count(DISTINCT host_id) AS DOUBLE) END
         AS superhost_share,
       CAST(sum((30 - availability_30) * price) FILTER (WHERE has_availability) AS DOUBLE)
         / count(*) FILTER (WHERE has_availability) AS avg_revenue
FROM silver_listings GROUP BY 1
"""
