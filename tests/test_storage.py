"""Round trips through CSV extracts and the versioned table store."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from roost.session import tune
from roost.sources.tables import TableStore, fresh_folder


def test_store_versions_and_partition_reload(spark):
    store = TableStore(spark, fresh_folder(spark, "store-test"))
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, part string")
    store.publish("t", df, ["part"])
    store.replace_partitions("t", spark.createDataFrame([(3, "b")], "id int, part string"), ["part"])
    store.replace_partitions("t", spark.createDataFrame([(3, "b")], "id int, part string"), ["part"])
    assert sorted(tuple(r) for r in store.read("t").select("id", "part").collect()) == [(1, "a"), (3, "b")]
    store.append("t", spark.createDataFrame([(4, "a")], "id int, part string"), ["part"])
    assert store.read("t").count() == 3
    first = store.current_path("t")
    with pytest.raises(Exception):
        store.publish("t", spark.createDataFrame([(1,)], "id int").select(F.raise_error(F.lit("boom")).alias("id")))
    assert store.current_path("t") == first and store.read("t").count() == 3


def test_partitioned_writes_do_not_sort_rows(spark):
    tune(spark)
    folder = fresh_folder(spark, "unsorted")
    spark.sql(f"CREATE TABLE unsorted_months (n BIGINT, month BIGINT) USING parquet PARTITIONED BY (month) LOCATION '{folder}'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO unsorted_months SELECT id, id % 12 FROM range(100)").head()[0]
    finally:
        spark.sql("DROP TABLE unsorted_months")
    assert "Sort" not in plan
