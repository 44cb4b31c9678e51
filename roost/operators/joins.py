"""Join helpers with explicit, checked broadcast decisions.

Lookups (LGA codes, suburbs, census rows, delivery lists, property and room-type
keys) are bounded by geography or by the number of deliveries, not by listing
volume. They are broadcast only after their row count is checked against a
bound; past the bound the join falls back to a shuffled join. Tables that grow
with the data (hosts, listings) are never broadcast: their joins shuffle on the
key, and adaptive execution splits a hot key's partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roost.functions.cleaning import name_key

# Largest lookup that is shipped whole to every task.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    The small side is checkpointed (written to the session's checkpoint folder)
    while it is counted, so the join that follows neither computes it again nor
    can see a stale copy if its source files change later in the session.
    Beyond the bound the frame is returned unchanged and the planner shuffles
    both sides.
    """
    # Persisting for the duration of the checkpoint makes Spark compute the small
    # side once (the checkpoint write otherwise recomputes it); the cache entry is
    # dropped straight after, so it cannot answer a later read of changed files.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = df.checkpoint(eager=True)
    finally:
        df.unpersist()
    return broadcast_if_small(stored, max_rows)


def broadcast_if_small(stored: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table, or a cheap view of one, for broadcast if it has at most ``max_rows`` rows."""
    return F.broadcast(stored) if stored.limit(max_rows + 1).count() <= max_rows else stored


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a large frame to a bounded lookup, broadcasting it when the check passes."""
    return big.join(bounded_broadcast(small, max_rows), on, how)


def join_on_names(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join where two names match after trimming spaces and lower-casing.

    Every matching lookup row counts, so repeated names repeat rows. The key is
    computed on the lookup side before broadcast and on the left side in the
    same projection as the join.
    """
    key = "__name_key"
    right_keyed = right.withColumn(key, name_key(F.col(right_col)))
    left_keyed = left.withColumn(key, name_key(F.col(left_col)))
    return lookup_join(left_keyed, right_keyed, key, how, max_rows).drop(key)


def keep_group_max(df: DataFrame, group: Sequence[str], measure: str) -> DataFrame:
    """Rows whose measure equals their group's maximum, ties all kept.

    The maximum per group is a partial aggregate joined back on the group key,
    so no group is gathered into one task.
    """
    best = df.groupBy(*group).agg(F.max(measure).alias("__group_max"))
    return df.join(best, list(group), "inner").where(F.col(measure) == F.col("__group_max")).drop("__group_max")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys where null equals null (a null month is its own group)."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])
