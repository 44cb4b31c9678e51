"""The bronze layer: unchanged copies of the landing tables, and a catalogue of what they hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roost.plans import loads
from roost.sources.raw import RawTables
from roost.sources.tables import TableStore


def build_bronze(landing: TableStore, bronze: TableStore, raw: RawTables) -> DataFrame:
    """Declare and load the five landing tables, copy them to the bronze store and return its catalogue.

    A rerun gives the same tables; the landing store also keeps the cells that could not be read.
    """
    loads.create_landing_tables(landing)
    loads.ingest_all(landing, raw)
    loads.publish_lookups(landing, raw)
    for name in loads.landing_schemas():
        landing.copy(name, name, bronze)
    return catalogue(bronze, list(loads.landing_schemas()))


def catalogue(store: TableStore, names: list[str]) -> DataFrame:
    """Type, position, row count and non-null cells of every column; each table is read once."""
    return reduce(DataFrame.unionByName, [_profile(store.read(name), name) for name in names])


def _profile(table: DataFrame, name: str) -> DataFrame:
    columns = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("column_type"),
            F.count(F.lit(1)).alias("rows"),
            F.count(F.col(field.name)).alias("filled"),
        )
        for position, field in enumerate(table.schema, 1)
    ]
    return table.agg(F.array(*columns).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))
