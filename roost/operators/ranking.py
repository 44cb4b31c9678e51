"""Sorting, top-k and ranking operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of each group in the given order, numbered from 1.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so each task forwards at most ``k`` rows per group and a hot group
    never gathers all of its rows in one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Global top ``k`` (planned as a take-ordered of per-task top ``k``)."""
    return df.orderBy(*order).limit(k)


def top_and_bottom(
    df: DataFrame,
    measure: str,
    tie_keys: Sequence[str],
    k: int,
    top_label: str,
    bottom_label: str,
    category_col: str = "category",
) -> DataFrame:
    """Label the first ``k`` groups by measure descending (nulls first) and the
    first ``k`` ascending (nulls last); a group may carry both labels."""
    ties = [F.col(c).asc() for c in tie_keys]
    top = top_k(df, [F.col(measure).desc_nulls_first(), *ties], k).withColumn(category_col, F.lit(top_label))
    bottom = top_k(df, [F.col(measure).asc_nulls_last(), *ties], k).withColumn(category_col, F.lit(bottom_label))
    return top.unionByName(bottom)
