"""Operators checked against brute-force versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from roost.operators import history as H
from roost.operators.joins import keep_group_max
from roost.operators.ranking import top_k_per_group

D = dt.date


def test_validity_ranges_match_a_plain_window(spark):
    # repeated rows, ties on the date, and one very frequent row cut into chunks
    rows = [(1, D(2021, 1, 1), "a")] * 7 + [(1, D(2021, 1, 1), "b"), (1, D(2021, 2, 1), "a"), (2, D(2021, 1, 5), None), (2, D(2021, 1, 5), "z")]
    df = spark.createDataFrame(rows, "k long, d date, v string")
    got = H.validity_ranges(df, ["k"], "d", ["v"])
    chunked = H.validity_ranges(df, ["k"], "d", ["v"], chunk_rows=3)

    def brute():
        out = []
        for k, grp in itertools.groupby(sorted(rows, key=lambda r: (r[0], r[1], (r[2] is not None, r[2] or ""))), key=lambda r: r[0]):
            g = list(grp)
            for i, r in enumerate(g):
                nxt = g[i + 1][1] if i + 1 < len(g) else None
                out.append((r[0], r[1], r[2], r[1], nxt, i + 1 == len(g)))
        return sorted(out, key=str)

    cols = ["k", "d", "v", "effective_from", "effective_to", "is_current"]
    assert sorted((tuple(r) for r in got.select(*cols).collect()), key=str) == brute()
    assert sorted((tuple(r) for r in chunked.select(*cols).collect()), key=str) == brute()


def test_expand_counted_chunks(spark):
    df = spark.createDataFrame([("x", 10), ("y", 1)], "name string, n long")
    out = H.expand_counted(df, "n", "i", chunk_rows=3).collect()
    assert sorted((r["name"], r["i"]) for r in out) == sorted([("x", i) for i in range(1, 11)] + [("y", 1)])


def test_rows_with_few_copies_stay_in_their_task(spark):
    df = spark.range(0, 100, 1, 4).select(F.lit(2).cast("long").alias("n"), F.spark_partition_id().alias("task"))
    out = H.expand_counted(df, "n", "i").select("task", F.spark_partition_id().alias("now")).collect()
    assert len(out) == 200 and all(r["task"] == r["now"] for r in out)


def test_last_per_key_orders_nulls_lowest(spark):
    df = spark.createDataFrame([(1, None, "b"), (1, "a", None), (1, "a", "c"), (2, None, None)], "k int, x string, y string")
    got = {r["k"]: (r["x"], r["y"]) for r in H.last_per_key(df, ["k"], ["x", "y"]).collect()}
    assert got == {1: ("a", "c"), 2: (None, None)}


def _history(spark, rows):
    return spark.createDataFrame(rows, "host_id long, v string, d date").select("host_id", "v", "d")


def test_scd2_merge_cases(spark):
    # key 1: A, A, B, A -> three versions; key 2: NULL then a value -> two; key 3 absent later -> stays open
    obs = [(1, "A", D(2021, 1, 1)), (1, "A", D(2021, 1, 2)), (1, "B", D(2021, 1, 3)), (1, "A", D(2021, 1, 4)),
           (2, None, D(2021, 1, 1)), (2, "x", D(2021, 1, 2)), (3, "q", D(2021, 1, 1))]
    df = spark.createDataFrame(obs, "host_id long, v string, d date")
    schema = "host_id long, v string, valid_from date, valid_to date, is_current boolean"
    hist = spark.createDataFrame([], schema)
    for day in sorted({o[2] for o in obs}):
        batch = df.where(F.col("d") == F.lit(day)).select("host_id", "v")
        hist = H.scd2_merge(hist, batch, "host_id", ["v"], F.lit(day))
    rows = sorted((tuple(r) for r in hist.collect()), key=str)
    assert sorted((r for r in rows if r[0] == 1), key=str) == sorted([
        (1, "A", D(2021, 1, 1), D(2021, 1, 3), False),
        (1, "A", D(2021, 1, 4), None, True),
        (1, "B", D(2021, 1, 3), D(2021, 1, 4), False),
    ], key=str)
    assert len([r for r in rows if r[0] == 2]) == 2
    assert [r for r in rows if r[0] == 3] == [(3, "q", D(2021, 1, 1), None, True)]
    compact = H.compact_history(df, "host_id", ["v"], "d")
    assert sorted((tuple(r) for r in compact.collect()), key=str) == rows
    again = H.scd2_merge(hist, df.where(F.col("d") == F.lit(D(2021, 1, 4))).select("host_id", "v"), "host_id", ["v"], F.lit(D(2021, 1, 4)))
    assert sorted((tuple(r) for r in again.collect()), key=str) == rows


def test_join_as_of_picks_the_version_of_the_day(spark):
    versions = spark.createDataFrame(
        [(1, "A", D(2021, 1, 1), D(2021, 2, 1)), (1, "B", D(2021, 2, 1), None)], "host_id long, v string, valid_from date, valid_to date"
    )
    facts = spark.createDataFrame([(1, D(2021, 1, 15)), (1, D(2021, 2, 1)), (1, None), (1, D(2020, 12, 1))], "host_id long, d date")
    got = sorted(((r["d"], r["v"]) for r in H.join_as_of(facts, versions, "host_id", "d").collect()), key=str)
    assert got == sorted([(D(2021, 1, 15), "A"), (D(2021, 2, 1), "B"), (None, None), (D(2020, 12, 1), None)], key=str)


def test_check_snapshot_rerun_against_pairs(spark):
    cols = ["host_id", "v", "d"]
    first_rows = [(1, "a", D(2021, 1, 1)), (1, "a", D(2021, 1, 1)), (1, "b", D(2021, 1, 2)), (2, None, D(2021, 1, 1))]
    later = [(1, "a", D(2021, 3, 1)), (1, "c", D(2021, 3, 1)), (2, None, D(2021, 3, 1)), (3, "n", D(2021, 3, 1))]
    first = H.check_snapshot(spark.createDataFrame(first_rows, "host_id long, v string, d date"), F.lit(D(2021, 1, 31)))
    out = H.check_snapshot_rerun(first, spark.createDataFrame(later, "host_id long, v string, d date"), "host_id", ["v"], F.lit(D(2021, 4, 30)))
    got = {}
    for r in out.collect():
        key = (r["host_id"], r["v"], r["d"], r["valid_from"], r["valid_to"])
        got[key] = got.get(key, 0) + r["copies"]

    # brute force: pair every later row with every open row of its key
    expect = {}
    open_rows = list(first_rows)
    for s in later:
        same_key = [c for c in open_rows if c[0] == s[0]]
        n = 1 if not same_key else sum(1 for c in same_key if c[1] != s[1])
        if n:
            k = (*s, D(2021, 4, 30), None)
            expect[k] = expect.get(k, 0) + n
    for c in open_rows:
        closed = any(s[0] == c[0] and s[1] != c[1] for s in later)
        k = (*c, D(2021, 1, 31), D(2021, 4, 30) if closed else None)
        expect[k] = expect.get(k, 0) + 1
    assert got == expect


def test_top_k_per_group_and_group_max(spark):
    df = spark.createDataFrame([("a", i, i % 3) for i in range(20)] + [("b", 1, 5), ("b", 2, 5)], "g string, id int, m int")
    top = top_k_per_group(df, ["g"], [F.col("m").desc(), F.col("id").asc()], 2).collect()
    assert sorted((r["g"], r["id"]) for r in top) == [("a", 2), ("a", 5), ("b", 1), ("b", 2)]
    best = keep_group_max(df, ["g"], "m").where(F.col("g") == "b").count()
    assert best == 2
