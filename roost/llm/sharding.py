"""Weighted rendezvous sharding: every key prefers one shard, whatever the others do.

A key draws a score for each shard from a hash of both and goes to the highest. A new
shard can only win keys for itself, so growing from n to n + 1 shards of equal weight
moves one key in n + 1 and none between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roost.llm.shared import stored


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to len(weights) - 1, that wins key; shares follow the weights.

    Equal keys meet in one shard, null keys too.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")

    def score(shard: int, weight: float) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.lit(float(weight)) / -F.log(draw)).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[score(i, w) for i, w in enumerate(weights)]))["shard"]


def number_slots(rows: DataFrame, shard: str = "shard", order: str = "doc_id") -> DataFrame:
    """Add ``slot``: 0, 1, 2 ... within each shard, without gaps.

    Rows are numbered within the task that wrote them and moved by the count of the tasks
    before, so a shard, or a key with very many rows, is never sorted in one place. The
    numbers hold for this call: another layout of the input deals them out anew.
    """
    kept = stored(rows.withColumn("_part", F.spark_partition_id()), "shard_rows")
    counts = kept.groupBy(shard, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(shard, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(shard, "_part").orderBy(order)
    numbered = kept.withColumn("_at", F.row_number().over(within) - 1)
    return numbered.join(offsets, [shard, "_part"]).select(
        *rows.columns, (F.col("_before") + F.col("_at")).cast("long").alias("slot")
    )


def shard_documents(docs: DataFrame, weights: Sequence[float] = (1.0,) * 8) -> DataFrame:
    """Place every document in a shard by its doc_id.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard, slot and
    grown_shard (the shard if one of average weight were added). Null texts count as empty;
    repeated doc_ids share a shard; an empty table gives no rows; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), grown).alias("grown_shard"),
    )
    return number_slots(rows)
