"""Readers for the raw tables the warehouse is built from.

Raw tables hold the delivered extracts as text cells already bound to canonical
column names: ``listing_extracts`` (one row per data line of a delivered monthly
file, with ``file_name`` and ``arrived_at``), ``extract_files`` (one row per
delivery with its raw header line), and the lookups ``census_g01``,
``census_g02``, ``lga_codes`` and ``lga_suburbs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = [
    "listing_extracts",
    "extract_files",
    "census_g01",
    "census_g02",
    "lga_codes",
    "lga_suburbs",
]


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one raw table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class RawTables:
    """Lazy accessors for the raw tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    @property
    def listing_extracts(self) -> DataFrame:
        return self.table("listing_extracts")

    @property
    def extract_files(self) -> DataFrame:
        return self.table("extract_files")

    @property
    def census_g01(self) -> DataFrame:
        return self.table("census_g01")

    @property
    def census_g02(self) -> DataFrame:
        return self.table("census_g02")

    @property
    def lga_codes(self) -> DataFrame:
        return self.table("lga_codes")

    @property
    def lga_suburbs(self) -> DataFrame:
        return self.table("lga_suburbs")
