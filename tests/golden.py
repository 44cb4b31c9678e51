"""A tiny hand-checked warehouse: six listing observations over two months.

All names are made up for the test. Every row is in neighbourhood Alpha, type
Apartment / Entire home for 2 guests; LGA code 100 is Alpha, suburb Alpha Beach
lies in Alpha, and the census gives LGA100 a monthly mortgage of 150.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from roost.plans import silver
from roost.schemas import CENSUS_G02_MEASURES, LISTING_COLUMNS, LISTING_SCHEMA

D = dt.date

# listing_id, scraped_date, host_id, host_neighbourhood, superhost, has_availability, availability_30, price, rating
GOLDEN_ROWS = [
    (1, D(2021, 1, 10), 10, "Alpha", False, True, 20, 100, 90),
    (2, D(2021, 1, 10), 10, "Alpha", False, True, 10, 200, None),
    (3, D(2021, 1, 10), 20, "Alpha Beach", False, False, 0, 50, 80),
    (1, D(2021, 2, 10), 10, "Alpha", True, True, 25, 100, 90),
    (2, D(2021, 2, 10), 10, "Alpha", True, True, 30, 200, 100),
    (3, D(2021, 2, 10), 20, "Alpha Beach", False, True, None, 60, 80),
]


def landing_rows(rows=GOLDEN_ROWS) -> list[tuple]:
    out = []
    for listing, day, host, host_nb, superhost, avail, a30, price, rating in rows:
        values = {
            "listing_id": listing,
            "scrape_id": int(day.strftime("%Y%m%d")) * 1_000_000,
            "scraped_date": day,
            "host_id": host,
            "host_name": f"Host {host}",
            "host_since": D(2015, 1, 1),
            "host_is_superhost": superhost,
            "host_neighbourhood": host_nb,
            "listing_neighbourhood": "Alpha",
            "property_type": "Apartment",
            "room_type": "Entire home",
            "accommodates": 2,
            "price": Decimal(price),
            "has_availability": avail,
            "availability_30": a30,
            "number_of_reviews": 5,
            "review_scores_rating": None if rating is None else Decimal(rating),
        }
        out.append(tuple(values.get(c) for c in LISTING_COLUMNS))
    return out


def golden_silver(spark: SparkSession, rows=GOLDEN_ROWS) -> DataFrame:
    return silver.silver_listings(spark.createDataFrame(landing_rows(rows), LISTING_SCHEMA))


def golden_lgas(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("c4ca4238a0b923820dcc509a6f75849b", "100", "Alpha")], "lga_id string, lga_code string, lga_name string")


def golden_suburbs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("Alpha Beach", "Alpha")], "suburb_name string, lga_name string")


def golden_census_g02(spark: SparkSession) -> DataFrame:
    values = {m: Decimal(0) for m in CENSUS_G02_MEASURES}
    values["median_mortgage_repay_monthly"] = Decimal(150)
    values["median_age_persons"] = Decimal(40)
    schema = "lga_code_2016 string, " + ", ".join(f"{m} decimal(18,2)" for m in CENSUS_G02_MEASURES)
    return spark.createDataFrame([("LGA100", *[values[m] for m in CENSUS_G02_MEASURES])], schema)
