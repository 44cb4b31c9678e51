"""Census reshaping and geography coverage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roost.functions.cleaning import name_key
from roost.functions.keys import census_key
from roost.functions.measures import as_double
from roost.operators.joins import lookup_join
from roost.schemas import CENSUS_AGE_BANDS, CENSUS_G01_STEMS, CENSUS_SEXES


def census_counts_long(census_counts: DataFrame) -> DataFrame:
    """Wide census person counts to one row per LGA, stem and sex (nulls kept)."""
    triples = ", ".join(
        f"'{stem}', '{sex}', CAST(`{stem}_{sex}` AS DECIMAL(18,2))" for stem in CENSUS_G01_STEMS for sex in CENSUS_SEXES
    )
    n = len(CENSUS_G01_STEMS) * len(CENSUS_SEXES)
    return census_counts.selectExpr("lga_code_2016", f"stack({n}, {triples}) AS (stem, sex, value)")


def lga_age_distribution(census_counts: DataFrame, lga_codes: DataFrame) -> DataFrame:
    """Persons and population share of each census age band per LGA."""
    counts = census_counts.where(F.col("tot_p_p") > 0)
    names = lga_codes.select(census_key(F.col("lga_code")).alias("lga_code_2016"), "lga_name")
    j = lookup_join(counts, names, "lga_code_2016", "left")
    bands = F.array(*[F.struct(F.lit(b).alias("age_band"), F.col(f"{b}_p").alias("persons")) for b in CENSUS_AGE_BANDS])
    long = j.select("lga_code_2016", "lga_name", "tot_p_p", F.inline(bands))
    return long.select(
        "lga_code_2016", "lga_name", "age_band", "persons", (as_double(F.col("persons")) / as_double(F.col("tot_p_p"))).alias("share")
    )


def census_coverage_gaps(lga_codes: DataFrame, census_counts: DataFrame, census_medians: DataFrame) -> DataFrame:
    """Census keys present in some but not all of the code list and both census tables."""
    codes = lga_codes.select(census_key(F.col("lga_code")).alias("lga_code_2016")).distinct().withColumn("in_lga_codes", F.lit(True))
    g01 = census_counts.select(F.trim("lga_code_2016").alias("lga_code_2016")).distinct().withColumn("in_g01", F.lit(True))
    g02 = census_medians.select(F.trim("lga_code_2016").alias("lga_code_2016")).distinct().withColumn("in_g02", F.lit(True))
    j = codes.join(g01, "lga_code_2016", "full_outer").join(g02, "lga_code_2016", "full_outer")
    flags = {c: F.coalesce(F.col(c), F.lit(False)) for c in ["in_lga_codes", "in_g01", "in_g02"]}
    out = j.select("lga_code_2016", *[v.alias(k) for k, v in flags.items()])
    return out.where(~(F.col("in_lga_codes") & F.col("in_g01") & F.col("in_g02")))


def suburb_mapping_conflicts(suburbs: DataFrame) -> DataFrame:
    """Suburbs mapped to two or more distinct LGAs (names trimmed, lower-cased)."""
    keyed = suburbs.select(name_key(F.col("suburb_name")).alias("suburb_key"), name_key(F.col("lga_name")).alias("lga_key"))
    agg = keyed.groupBy("suburb_key").agg(F.array_sort(F.collect_set("lga_key")).alias("lga_names"))
    return agg.select("suburb_key", F.size("lga_names").alias("lga_count"), "lga_names").where(F.col("lga_count") >= 2)


def unmatched_listing_neighbourhoods(silver: DataFrame, lga_codes: DataFrame) -> DataFrame:
    """Listing neighbourhoods that match no LGA name, with their row counts."""
    per_nb = silver.groupBy("listing_neighbourhood").agg(F.count(F.lit(1)).alias("rows"))
    names = lga_codes.select(name_key(F.col("lga_name")).alias("__k")).distinct()
    keyed = per_nb.withColumn("__k", name_key(F.col("listing_neighbourhood")))
    return lookup_join(keyed, names, "__k", "left_anti").select("listing_neighbourhood", "rows")


def unmapped_host_neighbourhoods(silver: DataFrame, suburbs: DataFrame, lga_codes: DataFrame) -> DataFrame:
    """Host neighbourhoods that are neither a mapped suburb nor an LGA name."""
    per_nb = silver.where(F.col("host_neighbourhood") != "unknown").groupBy("host_neighbourhood").agg(
        F.count_distinct("host_id").alias("hosts"), F.count(F.lit(1)).alias("rows")
    )
    known = (
        suburbs.select(name_key(F.col("suburb_name")).alias("__k"))
        .unionByName(lga_codes.select(name_key(F.col("lga_name")).alias("__k")))
        .distinct()
    )
    keyed = per_nb.withColumn("__k", name_key(F.col("host_neighbourhood")))
    return lookup_join(keyed, known, "__k", "left_anti").select("host_neighbourhood", "hosts", "rows")


# ---------------------------------------------------------------- reference SQL

CENSUS_COUNTS_LONG_SQL = "\nUNION ALL\n".join(
    f"SELECT lga_code_2016, '{stem}' AS stem, '{sex}' AS sex, CAST({stem}_{sex} AS DECIMAL(18,2)) AS value FROM silver_census_g01"
    for stem in CENSUS_G01_STEMS
    for sex in CENSUS_SEXES
)

LGA_AGE_DISTRIBUTION_SQL = "\nUNION ALL\n".join(
    f"SELECT c.lga_code_2016, l.lga_name, '{b}' AS age_band, c.{b}_p AS persons, "
    f"CAST(c.{b}_p AS DOUBLE) / CAST(c.tot_p_p AS DOUBLE) AS share "
    f"FROM silver_census_g01 c LEFT JOIN silver_lga_codes l ON c.lga_code_2016 = 'LGA' || l.lga_code WHERE c.tot_p_p > 0"
    for b in CENSUS_AGE_BANDS
)

CENSUS_COVERAGE_GAPS_SQL = """
WITH k AS (
  SELECT 'LGA' || lga_code AS key, 1 AS src FROM silver_lga_codes
  UNION ALL SELECT trim(lga_code_2016, ' '), 2 FROM silver_census_g01
  UNION ALL SELECT trim(lga_code_2016, ' '), 3 FROM silver_census_g02
),
f AS (SELECT key, bool_or(src = 1) AS a, bool_or(src = 2) AS b, bool_or(src = 3) AS c FROM k GROUP BY key)
SELECT key AS lga_code_2016, a AS in_lga_codes, b AS in_g01, c AS in_g02 FROM f WHERE NOT (a AND b AND c)
"""

SUBURB_MAPPING_CONFLICTS_SQL = """
SELECT suburb_key, CAST(count(DISTINCT lga_key) AS INTEGER) AS lga_count, list_sort(list(DISTINCT lga_key)) AS lga_names
FROM (SELECT lower(trim(suburb_name, ' ')) AS suburb_key, lower(trim(lga_name, ' ')) AS lga_key FROM silver_lga_suburbs)
GROUP BY 1 HAVING count(DISTINCT lga_key) >= 2
"""

UNMATCHED_LISTING_NEIGHBOURHOODS_SQL = """
SELECT listing_neighbourhood, count(*) AS rows FROM silver_listings s
WHERE NOT EXISTS (SELECT 1 FROM silver_lga_codes l WHERE lower(trim(l.lga_name, ' ')) = lower(trim(s.listing_neighbourhood, ' ')))
GROUP BY 1
"""

UNMAPPED_HOST_NEIGHBOURHOODS_SQL = """
SELECT host_neighbourhood, count(DISTINCT host_id) AS hosts, count(*) AS rows FROM silver_listings s
WHERE host_neighbourhood <> 'unknown'
  AND NOT EXISTS (SELECT 1 FROM silver_lga_suburbs m WHERE lower(trim(m.suburb_name, ' ')) = lower(trim(s.host_neighbourhood, ' ')))
  AND NOT EXISTS (SELECT 1 FROM silver_lga_codes l WHERE lower(trim(l.lga_name, ' ')) = lower(trim(s.host_neighbourhood, ' ')))
GROUP BY 1
"""
