"""Every check of the star schema passes on sound tables and counts what breaks it. All rows are made up."""

from __future__ import annotations

from roost.plans.constraints import check_star
from roost.sources.tables import TableStore, fresh_folder

DIMENSIONS = [("dim_host", "host_id long"), ("dim_property", "property_id string"), ("dim_room_type", "room_type_id string")]
FACT = "listing_id long, scrape_id long, dim_host_id long, dim_property_id string, dim_roomtype_id string, listing_neighbourhood string"


def report(spark, dimension_rows, lgas, fact):
    store = TableStore(spark, fresh_folder(spark, "star-test"))
    for name, key in DIMENSIONS:
        store.publish(name, spark.createDataFrame(dimension_rows, f"{key.replace('long', 'string')}, is_current boolean"))
    store.publish("dim_lga", spark.createDataFrame(lgas, "lga_code string, lga_name string"))
    store.publish("silver_census_g02", spark.createDataFrame([("LGA1",), ("LGA2",), (None,)], "lga_code_2016 string"))
    store.publish("fact_listing", spark.createDataFrame(fact, FACT))
    found = {r["test_name"]: r for r in check_star(store).collect()}
    assert len(found) == 10
    assert all(r["passed"] == (r["failures"] == 0) for r in found.values())
    return {name: r["failures"] for name, r in found.items() if r["failures"]}


def test_sound_tables_pass_and_each_fault_is_counted(spark):
    sound = [("1", True), ("1", False), ("2", True)]
    lgas = [("1", "Alpha"), ("2", " beta")]
    fact = [(1, 1, 1, "p", "r", "alpha "), (1, 2, 1, "p", "r", "BETA")]
    assert report(spark, sound, lgas, fact) == {}
    assert report(spark, [], [], []) == {}

    two_or_none = [("1", True), ("1", True), ("2", False), ("3", True)]
    broken = [(1, 1, None, None, None, "alpha"), (1, 1, None, None, "r", None), (1, 1, None, "p", "r", "gamma"), (2, 1, 1, "p", "r", "beta")]
    assert report(spark, two_or_none, [*lgas, ("2", "Beta"), ("9", "Ninth"), ("9", "Ninth")], broken) == {
        "dim_host_current": 2,
        "dim_property_current": 2,
        "dim_room_type_current": 2,
        "dim_lga_code_unique": 2,
        "dim_lga_census": 2,
        "fact_listing_unique": 1,
        "fact_host_found": 3,
        "fact_property_found": 2,
        "fact_room_type_found": 1,
        "fact_neighbourhood_lga": 2,
    }
