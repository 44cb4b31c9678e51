"""Checks of the stored star schema: unique and current keys, found references, complete facts.

Every check counts what breaks it, so a report always has all of them. Checks of the fact's
references share one scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roost.functions.cleaning import name_key
from roost.functions.keys import census_key
from roost.operators.joins import bounded_broadcast
from roost.sources.tables import TableStore

FACT_REFERENCES = {
    "fact_host_found": "dim_host_id",
    "fact_property_found": "dim_property_id",
    "fact_room_type_found": "dim_roomtype_id",
}


def _result(failures: DataFrame, name: str) -> DataFrame:
    return failures.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("test_name"), "failures")


def not_once_current(dimension: DataFrame, key: str) -> DataFrame:
    """Key values that have no current version, or several."""
    current = F.sum(F.col("is_current").cast("long"))
    return dimension.groupBy(key).agg(F.coalesce(current, F.lit(0)).alias("current")).where("current <> 1")


def repeated(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that several rows have."""
    return rows.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")


def unknown(rows: DataFrame, key: Column, known: DataFrame, known_key: Column) -> DataFrame:
    """Rows whose key is null or is in no row of ``known``, a table bounded by geography."""
    keys = bounded_broadcast(known.select(known_key.alias("__known")).distinct())
    return rows.join(keys, key == F.col("__known"), "left_anti")


def check_star(store: TableStore) -> DataFrame:
    """The number of failures of each of the ten checks of a built warehouse, and whether it passed."""
    fact, lgas = store.read("fact_listing"), store.read("dim_lga")
    names = bounded_broadcast(lgas.select(name_key(F.col("lga_name")).alias("__lga")).distinct())
    joined = fact.join(names, name_key(F.col("listing_neighbourhood")) == F.col("__lga"), "left")
    missing = {test: F.count_if(F.col(c).isNull()) for test, c in (FACT_REFERENCES | {"fact_neighbourhood_lga": "__lga"}).items()}
    counts = joined.agg(F.array(*[F.struct(F.lit(t).alias("test_name"), n.alias("failures")) for t, n in missing.items()]).alias("all"))
    results = [
        _result(not_once_current(store.read("dim_host"), "host_id"), "dim_host_current"),
        _result(not_once_current(store.read("dim_property"), "property_id"), "dim_property_current"),
        _result(not_once_current(store.read("dim_room_type"), "room_type_id"), "dim_room_type_current"),
        _result(repeated(lgas, ["lga_code"]), "dim_lga_code_unique"),
        _result(
            unknown(lgas, census_key(F.col("lga_code")), store.read("silver_census_g02"), F.col("lga_code_2016")), "dim_lga_census"
        ),
        _result(repeated(fact, ["listing_id", "scrape_id"]), "fact_listing_unique"),
        counts.select(F.inline("all")),
    ]
    return reduce(DataFrame.unionByName, results).withColumn("passed", F.col("failures") == 0)
