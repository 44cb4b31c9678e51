"""Edge cases of the cleaning and measure expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roost.functions import cleaning as C
from roost.functions import measures as M


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_day_first_and_iso_dates(spark):
    df = one_col(spark, ["3/4/2020", "2020-05-11", "31/02/2020", "2020-5-1", " 1/1/2021", None])
    got = [r[0] for r in df.select(C.parse_date(F.col("x"))).collect()]
    assert got == [dt.date(2020, 4, 3), dt.date(2020, 5, 11), None, None, None, None]


def test_flags(spark):
    df = one_col(spark, ["t", "True", "f", "T", "yes", None])
    assert [r[0] for r in df.select(C.parse_flag(F.col("x"))).collect()] == [True, True, False, False, False, False]


def test_integers_accept_zero_fraction_only(spark):
    df = one_col(spark, ["2.0", "7", " 3 ", "2.5", "abc", "1e2", "99999999999", None])
    ints = [r[0] for r in df.select(C.parse_int(F.col("x"))).collect()]
    reasons = [r[0] for r in df.select(C.int_violation(F.col("x"))).collect()]
    assert ints == [2, 7, 3, None, None, 100, None, None]
    assert reasons == [None, None, None, "not_an_integer", "not_a_number", None, "not_an_integer", None]


def test_money_and_tokens(spark):
    df = one_col(spark, ["150.0", "$1,250.00", "abc", "nan", "", "NULL", "12.345"])
    cleaned = df.select(C.parse_money(C.null_if_token(F.col("x"))).cast("string")).collect()
    assert [r[0] for r in cleaned] == ["150.00", None, None, None, None, None, "12.35"]
    bad = df.select(C.money_violation(C.null_if_token(F.col("x")))).collect()
    assert [r[0] for r in bad] == [None, "not_a_number", "not_a_number", None, None, None, None]


def test_normalize_text(spark):
    df = one_col(spark, [" Alpha ", "  ", None, "ÉCOLE"])
    assert [r[0] for r in df.select(C.normalize_text(F.col("x"))).collect()] == ["alpha", "unknown", "unknown", "école"]


def test_truncated_percentage_change(spark):
    df = spark.createDataFrame([(150, 100), (250, 100), (50, 100), (0, 100), (5, 0), (5, None)], "cur long, prev long")
    got = [r[0] for r in df.select(M.pct_change_truncated(F.col("cur"), F.col("prev"))).collect()]
    assert got == [0.0, 100.0, 0.0, -100.0, None, None]


def test_round_percent_half_away_from_zero(spark):
    df = spark.createDataFrame([(201, 20000), (1, 8), (-1, 8), (2, 3), (0, 0)], "n long, d long")
    got = [r[0] for r in df.select(M.round_percent(F.col("n"), F.col("d"))).collect()]
    assert got == [1.01, 12.5, -12.5, 66.67, None]


def test_pearson_is_null_without_variance(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 5.0), (None, 3.0)], "x double, y double")
    assert df.agg(M.pearson(F.col("x"), F.col("y"))).first()[0] is None
    df2 = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.5)], "x double, y double")
    assert 0.99 < df2.agg(M.pearson(F.col("x"), F.col("y"))).first()[0] <= 1.0


def test_median_interpolates_on_cents(spark):
    df = spark.createDataFrame([(g, v) for g, v in [(1, "1.01"), (1, "1.02"), (2, "5.00")]], "g int, v string")
    df = df.select("g", F.col("v").cast("decimal(18,2)").alias("v"))
    got = dict(df.groupBy("g").agg(M.median_of_money(F.col("v"))).collect())
    assert got == {1: 1.015, 2: 5.0}
