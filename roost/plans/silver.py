"""Silver: cleaned, defaulted copies of the landing tables.

Silver listings keep every landing row: five text columns are trimmed,
lower-cased and defaulted to ``unknown``; missing numbers become 0 and missing
flags false (which biases averages toward 0, as the marts define them).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roost.functions import cleaning as C
from roost.schemas import (
    CENSUS_G01_MEASURES,
    CENSUS_G02_MEASURES,
    DECIMAL_COLUMNS,
    FLAG_COLUMNS,
    INT_COLUMNS,
    LISTING_COLUMNS,
    TEXT_COLUMNS,
)

# Census totals that must be non-negative; a negative total becomes null.
CENSUS_TOTALS = ["tot_p_p", "tot_p_m", "tot_p_f"]


def silver_listings(landing: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One cleaned row per landing row, 22 columns in landing order and those in ``keep``."""
    cols = []
    for name in LISTING_COLUMNS:
        c = F.col(name)
        if name in TEXT_COLUMNS:
            c = C.normalize_text(c)
        elif name in INT_COLUMNS or name in DECIMAL_COLUMNS:
            c = F.coalesce(c, F.lit(0).cast(landing.schema[name].dataType))
        elif name in FLAG_COLUMNS:
            c = F.coalesce(c, F.lit(False))
        cols.append(c.alias(name))
    return landing.select(*cols, *keep)


def silver_census_g01(landing: DataFrame) -> DataFrame:
    """Trimmed key, null keys dropped; totals null if negative (ordered p, m, f),
    other counts zero-filled."""
    others = [m for m in CENSUS_G01_MEASURES if m not in CENSUS_TOTALS]
    return landing.where(F.col("lga_code_2016").isNotNull()).selectExpr(
        "TRIM(lga_code_2016) AS lga_code_2016",
        *[f"CASE WHEN `{t}` >= 0 THEN `{t}` END AS `{t}`" for t in CENSUS_TOTALS],
        *[f"COALESCE(`{m}`, CAST(0 AS DECIMAL(18,2))) AS `{m}`" for m in others],
    )


def silver_census_g02(landing: DataFrame) -> DataFrame:
    """Trimmed key, null keys dropped (a key of spaces stays as ''), measures
    zero-filled, negatives kept."""
    return landing.where(F.col("lga_code_2016").isNotNull()).select(
        F.trim("lga_code_2016").alias("lga_code_2016"),
        *[F.coalesce(F.col(m), F.lit(0).cast("decimal(18,2)")).alias(m) for m in CENSUS_G02_MEASURES],
    )


def silver_lga_codes(landing: DataFrame) -> DataFrame:
    """Both columns trimmed, case kept; blank codes dropped; repeats kept."""
    return landing.select(F.trim("lga_code").alias("lga_code"), F.trim("lga_name").alias("lga_name")).where(
        F.col("lga_code").isNotNull() & (F.col("lga_code") != "")
    )


def silver_lga_suburbs(landing: DataFrame) -> DataFrame:
    """Both columns trimmed, case kept; a row drops if either side is blank."""
    t = landing.select(F.trim("suburb_name").alias("suburb_name"), F.trim("lga_name").alias("lga_name"))
    return t.where(
        F.col("suburb_name").isNotNull() & (F.col("suburb_name") != "") & F.col("lga_name").isNotNull() & (F.col("lga_name") != "")
    )


# ---------------------------------------------------------------- reference SQL


def _sql_text(c: str) -> str:
    return f"coalesce(nullif(lower(trim({c}, ' ')), ''), 'unknown') AS {c}"


def _sql_silver_listing(c: str) -> str:
    if c in TEXT_COLUMNS:
        return _sql_text(c)
    if c in INT_COLUMNS or c in DECIMAL_COLUMNS:
        return f"coalesce({c}, 0) AS {c}"
    if c in FLAG_COLUMNS:
        return f"coalesce({c}, false) AS {c}"
    return c


SILVER_LISTINGS_SQL = "SELECT " + ", ".join(_sql_silver_listing(c) for c in LISTING_COLUMNS) + " FROM landing_listings"

SILVER_CENSUS_G01_SQL = (
    "SELECT trim(lga_code_2016, ' ') AS lga_code_2016, "
    + ", ".join(f"CASE WHEN {t} >= 0 THEN {t} END AS {t}" for t in CENSUS_TOTALS)
    + ", "
    + ", ".join(f"coalesce({m}, 0) AS {m}" for m in CENSUS_G01_MEASURES if m not in CENSUS_TOTALS)
    + " FROM landing_census_g01 WHERE lga_code_2016 IS NOT NULL"
)

SILVER_CENSUS_G02_SQL = (
    "SELECT trim(lga_code_2016, ' ') AS lga_code_2016, "
    + ", ".join(f"coalesce({m}, 0) AS {m}" for m in CENSUS_G02_MEASURES)
    + " FROM landing_census_g02 WHERE lga_code_2016 IS NOT NULL"
)

SILVER_LGA_CODES_SQL = """
SELECT * FROM (SELECT trim(lga_code, ' ') AS lga_code, trim(lga_name, ' ') AS lga_name FROM landing_lga_codes)
WHERE lga_code IS NOT NULL AND lga_code <> ''
"""

SILVER_LGA_SUBURBS_SQL = """
SELECT * FROM (SELECT trim(suburb_name, ' ') AS suburb_name, trim(lga_name, ' ') AS lga_name FROM landing_lga_suburbs)
WHERE suburb_name IS NOT NULL AND suburb_name <> '' AND lga_name IS NOT NULL AND lga_name <> ''
"""
