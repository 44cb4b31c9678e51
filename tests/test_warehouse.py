"""Refreshing a stored warehouse against rebuilding it."""

from __future__ import annotations

import datetime as dt

import pytest

from roost.plans import warehouse

LOOKUPS = ("census_g01", "census_g02", "lga_codes", "lga_suburbs")


def rows_of(store, name):
    return sorted(map(repr, store.read(name).collect()))


def test_fingerprints_tell_repeats_and_nulls_apart(spark):
    def prints(rows):
        fact = spark.createDataFrame(rows, "scrape_month date, a string, b string")
        return [tuple(r) for r in warehouse.month_fingerprints(fact).collect()]

    month = dt.date(2021, 1, 1)
    one, other = (month, "x", None), (month, None, "x")
    assert prints([one, other]) == prints([other, one])
    assert len({str(prints(rows)) for rows in ([one], [other], [one, one], [other, other], [one, other])}) == 5
