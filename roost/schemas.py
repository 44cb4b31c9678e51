"""Column lists and Spark types of the landing tables.

Money, scores and census counts are exact decimals. Spark needs a bound on a
decimal, so unbounded numerics are stored as decimal(18,2).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Listing columns of a monthly extract, in landing order.
LISTING_COLUMNS = [
    "listing_id",
    "scrape_id",
    "scraped_date",
    "host_id",
    "host_name",
    "host_since",
    "host_is_superhost",
    "host_neighbourhood",
    "listing_neighbourhood",
    "property_type",
    "room_type",
    "accommodates",
    "price",
    "has_availability",
    "availability_30",
    "number_of_reviews",
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_value",
]

ID_COLUMNS = ["listing_id", "scrape_id", "host_id"]
DATE_COLUMNS = ["scraped_date", "host_since"]
FLAG_COLUMNS = ["host_is_superhost", "has_availability"]
INT_COLUMNS = ["accommodates", "availability_30", "number_of_reviews"]
SCORE_COLUMNS = [
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_value",
]
DECIMAL_COLUMNS = ["price"] + SCORE_COLUMNS
NUMERIC_COLUMNS = INT_COLUMNS + DECIMAL_COLUMNS
TEXT_COLUMNS = [
    "host_name",
    "host_neighbourhood",
    "listing_neighbourhood",
    "property_type",
    "room_type",
]
# Host attributes whose changes the host history tracks.
HOST_TRACKED_COLUMNS = ["host_name", "host_since", "host_is_superhost", "host_neighbourhood"]

LISTING_TYPES: dict[str, T.DataType] = {
    **{c: T.LongType() for c in ID_COLUMNS},
    **{c: T.DateType() for c in DATE_COLUMNS},
    **{c: T.BooleanType() for c in FLAG_COLUMNS},
    **{c: T.IntegerType() for c in INT_COLUMNS},
    **{c: MONEY for c in DECIMAL_COLUMNS},
    **{c: T.StringType() for c in TEXT_COLUMNS},
}

LISTING_SCHEMA = T.StructType([T.StructField(c, LISTING_TYPES[c]) for c in LISTING_COLUMNS])
LANDING_LISTING_SCHEMA = T.StructType(
    LISTING_SCHEMA.fields + [T.StructField("file_name", T.StringType())]
)

# Cell texts that mean "missing" in the delivered extracts (matched exactly).
NULL_TOKENS = ["", "nan", "NaT", "NaN", "NA", "N/A", "NULL", "null"]

# Flag texts that mean true; every other value, null included, is false.
TRUE_FLAGS = ["t", "True"]

# Accepted date layouts: ISO and day-first with optional zero padding.
DATE_FORMATS = ["yyyy-MM-dd", "d/M/yyyy"]
DATE_SHAPES = {"yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "d/M/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"}

# Census G01 person-count stems in the order of the census table; each carries
# the suffixes _m, _f and _p (male, female, persons).
CENSUS_G01_STEMS = [
    "tot_p",
    "age_0_4_yr",
    "age_5_14_yr",
    "age_15_19_yr",
    "age_20_24_yr",
    "age_25_34_yr",
    "age_35_44_yr",
    "age_45_54_yr",
    "age_55_64_yr",
    "age_65_74_yr",
    "age_75_84_yr",
    "age_85ov",
    "counted_census_night_home",
    "count_census_nt_ewhere_aust",
    "indigenous_psns_aboriginal",
    "indig_psns_torres_strait_is",
    "indig_bth_abor_torres_st_is",
    "indigenous_p_tot",
    "birthplace_australia",
    "birthplace_elsewhere",
    "lang_spoken_home_eng_only",
    "lang_spoken_home_oth_lang",
    "australian_citizen",
    "age_psns_att_educ_inst_0_4",
    "age_psns_att_educ_inst_5_14",
    "age_psns_att_edu_inst_15_19",
    "age_psns_att_edu_inst_20_24",
    "age_psns_att_edu_inst_25_ov",
    "high_yr_schl_comp_yr_12_eq",
    "high_yr_schl_comp_yr_11_eq",
    "high_yr_schl_comp_yr_10_eq",
    "high_yr_schl_comp_yr_9_eq",
    "high_yr_schl_comp_yr_8_belw",
    "high_yr_schl_comp_d_n_g_sch",
    "count_psns_occ_priv_dwgs",
    "count_persons_other_dwgs",
]
CENSUS_SEXES = ["m", "f", "p"]
CENSUS_G01_MEASURES = [f"{stem}_{sex}" for stem in CENSUS_G01_STEMS for sex in CENSUS_SEXES]

# Census age bands, youngest first.
CENSUS_AGE_BANDS = [
    "age_0_4_yr",
    "age_5_14_yr",
    "age_15_19_yr",
    "age_20_24_yr",
    "age_25_34_yr",
    "age_35_44_yr",
    "age_45_54_yr",
    "age_55_64_yr",
    "age_65_74_yr",
    "age_75_84_yr",
    "age_85ov",
]

# Census G02 medians and averages, in the order of the census table.
CENSUS_G02_MEASURES = [
    "median_age_persons",
    "median_mortgage_repay_monthly",
    "median_tot_prsnl_inc_weekly",
    "median_rent_weekly",
    "median_tot_fam_inc_weekly",
    "average_num_psns_per_bedroom",
    "median_tot_hhd_inc_weekly",
    "average_household_size",
]

# Prefix that turns a bare LGA code into the census key.
CENSUS_KEY_PREFIX = "LGA"

# Raw extract rows as delivered: ids already bigint, every other listing cell as
# text, plus the delivered file's name and arrival time.
RAW_LISTING_EXTRACT_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c in ID_COLUMNS else T.StringType()) for c in LISTING_COLUMNS]
    + [T.StructField("file_name", T.StringType()), T.StructField("arrived_at", T.TimestampType())]
)
