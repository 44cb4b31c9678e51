"""Slowly changing history: validity ranges, compaction, merges and as-of joins.

All operators keep hot keys off a single task: per-key windows only ever see
rows already reduced to one per key and date (bounded by the calendar), and
per-row outputs are rebuilt from counted groups in bounded chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of identical rows one task re-expands from a counted group.
EXPAND_CHUNK_ROWS = 200_000


def _ordered(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row greatest in ``order`` (ascending, nulls lowest).

    Strings compare by code point and false sorts before true. Extra ``values``
    come from that same row. Computed as ``max(struct(...))``, which aggregates
    partially on each task before the shuffle, so hot keys are cheap.
    """
    # Key columns are equal within a group, so leaving them out of the struct
    # does not change which row is greatest.
    fields = [c for c in order if c not in keys] + [v for v in values if v not in order and v not in keys]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in fields])


def expand_counted(df: DataFrame, count_col: str, index_col: str, chunk_rows: int = EXPAND_CHUNK_ROWS) -> DataFrame:
    """Repeat each row ``count`` times, numbering copies 1..count in ``index_col``.

    Rows with few copies are repeated where they are. Larger counts are cut into chunks
    that are spread over tasks before the copies are generated, so one very frequent row
    never lands on a single task. Both read ``df``: the shuffle below it is shared if its
    rows come from stored tables.
    """
    chunk = F.lit(chunk_rows)
    n = F.col(count_col)
    few = df.where(n <= chunk).withColumn(index_col, F.explode(F.sequence(F.lit(1).cast("long"), n.cast("long"))))
    chunks = df.where(n > chunk).withColumn("__chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("long"))))
    spread = chunks.repartition(*[F.col(c) for c in df.columns], F.col("__chunk"))
    lo = F.col("__chunk") * chunk + 1
    hi = F.least(n, (F.col("__chunk") + 1) * chunk)
    many = spread.withColumn(index_col, F.explode(F.sequence(lo, hi))).drop("__chunk")
    return few.unionByName(many)


def validity_ranges(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    ties: Sequence[str] = (),
    from_col: str = "effective_from",
    to_col: str = "effective_to",
    current_col: str = "is_current",
    carry: Sequence[str] = (),
    chunk_rows: int = EXPAND_CHUNK_ROWS,
) -> DataFrame:
    """One output row per input row with a validity range per key.

    ``carry`` names attributes determined by the key that are kept as they are.

    Rows of a key are ordered by date, then by ``ties`` ascending with nulls
    first. A row is valid from its date to the next row's date (equal dates give
    zero-length ranges); the last row of each key is current with an open end.

    Identical rows are counted first, so the per-key window sees one row per
    distinct (date, ties) value and the copies are regenerated in chunks.
    """
    group_cols = list(keys) + [date_col] + [t for t in ties if t not in keys and t != date_col]
    group_cols += [c for c in carry if c not in group_cols]
    counted = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*keys).orderBy(*_ordered([date_col, *[t for t in ties if t != date_col]]))
    ranged = counted.withColumns(
        {"__next": F.lead(F.col(date_col)).over(w), "__last": F.lead(F.lit(1)).over(w).isNull()}
    )
    copies = expand_counted(ranged, "__n", "__i", chunk_rows)
    final_copy = F.col("__i") == F.col("__n")
    out = copies.withColumns(
        {
            from_col: F.col(date_col),
            to_col: F.when(final_copy, F.col("__next")).otherwise(F.col(date_col)),
            current_col: final_copy & F.col("__last"),
        }
    )
    return out.drop("__n", "__next", "__last", "__i")


def compact_history(
    obs: DataFrame,
    key: str,
    tracked: Sequence[str],
    date_col: str,
    from_col: str = "valid_from",
    to_col: str = "valid_to",
    current_col: str = "is_current",
) -> DataFrame:
    """Versions from observations holding one row per (key, date).

    A version starts at a key's first date and at every date whose tracked
    values differ null-safely from the previous date's. Ranges are half-open:
    ``valid_to`` is the next version's start, null for the open version.
    """
    w = Window.partitionBy(key).orderBy(F.col(date_col))
    unchanged = F.lit(True)
    for c in tracked:
        unchanged = unchanged & F.col(c).eqNullSafe(F.lag(F.col(c)).over(w))
    starts = obs.withColumn("__first", F.lag(F.col(date_col)).over(w).isNull()).withColumn("__same", unchanged)
    versions = starts.where(F.col("__first") | ~F.col("__same")).select(key, *tracked, F.col(date_col).alias(from_col))
    wv = Window.partitionBy(key).orderBy(F.col(from_col))
    return versions.withColumn(to_col, F.lead(F.col(from_col)).over(wv)).withColumn(current_col, F.col(to_col).isNull())


def scd2_merge(
    history: DataFrame,
    batch: DataFrame,
    key: str,
    tracked: Sequence[str],
    at: Column,
    from_col: str = "valid_from",
    to_col: str = "valid_to",
    current_col: str = "is_current",
) -> DataFrame:
    """Merge one batch (one row per key) observed at ``at`` into history.

    New keys open a version from ``at``; a key whose open version differs in any
    tracked value (null-safe) has it closed at ``at`` and a new version opened;
    unchanged keys and keys absent from the batch stay open. Closed versions pass
    through untouched. Merging the same batch again changes nothing.
    """
    cols = [key, *tracked, from_col, to_col, current_col]
    closed = history.where(F.col(to_col).isNotNull()).select(*cols)
    open_ = history.where(F.col(to_col).isNull()).select(*cols)
    b = batch.select(F.col(key), *[F.col(c).alias(f"__b_{c}") for c in tracked], F.lit(True).alias("__in_batch"))
    in_hist = F.col(from_col).isNotNull()
    in_batch = F.col("__in_batch").isNotNull()
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"__b_{c}"))
    types = {f.name: f.dataType for f in history.schema}

    def version(values: Sequence[Column]) -> Column:
        return F.struct(*[v.cast(types[c]).alias(c) for c, v in zip(cols, values, strict=True)])

    old = [F.col(key), *[F.col(c) for c in tracked], F.col(from_col)]
    kept = version([*old, F.col(to_col), F.col(current_col)])
    closing = version([*old, at, F.lit(False)])
    opening = version([F.col(key), *[F.col(f"__b_{c}") for c in tracked], at, F.lit(None), F.lit(True)])
    versions = (
        F.when(in_hist & (~in_batch | same), F.array(kept)).when(in_hist, F.array(closing, opening)).otherwise(F.array(opening))
    )
    merged = open_.join(b, key, "full_outer").select(F.inline(versions))
    return closed.unionByName(merged)


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    from_col: str = "valid_from",
    to_col: str = "valid_to",
) -> DataFrame:
    """Left join each fact to the version of its key valid on the fact's date.

    The equi-join on the key shuffles both sides; the range test runs inside the
    join. A hot key's fact partition is split by adaptive skew handling, and the
    version side holds only a handful of rows per key.
    """
    v = versions.withColumnRenamed(key, "__v_key")
    cond = (
        (facts[key] == v["__v_key"])
        & (v[from_col] <= facts[date_col])
        & (v[to_col].isNull() | (facts[date_col] < v[to_col]))
    )
    return facts.join(v, cond, "left").drop("__v_key")


def check_snapshot(source: DataFrame, run_at: Column) -> DataFrame:
    """First capture of a check-strategy snapshot: every source row, open from ``run_at``.

    Identical rows are kept as one row with a ``copies`` count.
    """
    return (
        source.groupBy(*source.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumns({"valid_from": run_at, "valid_to": F.lit(None).cast("date")})
    )


def check_snapshot_rerun(
    existing: DataFrame, source: DataFrame, key: str, check_cols: Sequence[str], run_at: Column
) -> DataFrame:
    """Run a check-strategy snapshot again without reducing the source per key.

    Every source row is compared with every open snapshot row of its key: it is
    inserted once per open row whose checked values differ (null-safe), or once
    if the key is new; an open row is closed at ``run_at`` when any source row
    of its key differs from it. Repeated keys therefore multiply rows. The
    multiplicities are computed from counts per key and per (key, values), so no
    pairs are formed; results carry them in ``copies``.
    """
    from roost.operators.joins import null_safe_join

    cols = list(source.columns)
    groups = [key, *check_cols]
    current = existing.where(F.col("valid_to").isNull())
    cur_n = current.groupBy(key).agg(F.sum("copies").alias("__cur_n"))
    cur_same = current.groupBy(*groups).agg(F.sum("copies").alias("__cur_same"))
    src = source.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    src_n = src.groupBy(key).agg(F.sum("__n").alias("__src_n"))
    src_same = src.groupBy(*groups).agg(F.sum("__n").alias("__src_same"))

    ins = null_safe_join(src.join(cur_n, key, "left"), cur_same, groups, "left")
    differing = F.when(F.col("__cur_n").isNull(), F.lit(1)).otherwise(F.col("__cur_n") - F.coalesce("__cur_same", F.lit(0)))
    inserted = ins.select(*cols, (F.col("__n") * differing).alias("copies")).where(F.col("copies") > 0).withColumns(
        {"valid_from": run_at, "valid_to": F.lit(None).cast("date")}
    )
    cl = null_safe_join(current.join(src_n, key, "left"), src_same, groups, "left")
    closes = F.col("__src_n").isNotNull() & ((F.col("__src_n") - F.coalesce("__src_same", F.lit(0))) > 0)
    updated = cl.select(*cols, "copies", "valid_from", F.when(closes, run_at).cast("date").alias("valid_to"))
    closed_before = existing.where(F.col("valid_to").isNotNull()).select(*cols, "copies", "valid_from", "valid_to")
    return closed_before.unionByName(updated).unionByName(inserted.select(*cols, "copies", "valid_from", "valid_to"))
