"""Hashed surrogate keys and code prefixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roost.schemas import CENSUS_KEY_PREFIX


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the values joined by a pipe; null if any value is null."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(p.cast("string"))
    return F.md5(F.concat(*pieces))


def census_key(lga_code: Column) -> Column:
    """Census key of a bare LGA code: the prefix 'LGA' followed by the code."""
    return F.concat(F.lit(CENSUS_KEY_PREFIX), lga_code)
