"""A filter of fixed size that tells which keys of a corpus can occur more than once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roost.llm.shared import short_shuffles, stored

#: 16 MB, whatever the corpus; a crowded filter only lets more single keys through.
FILTER_BITS = 1 << 27


def repeated_keys(counts: DataFrame) -> np.ndarray:
    """The filter for rows (key long, n): a bit is set for every key with n above 1."""
    at = F.pmod("key", F.lit(FILTER_BITS)) + 1  # the bitmap functions count from 1
    with short_shuffles(counts.sparkSession):
        parts = (
            counts.where("n > 1")
            .select(at.alias("at"))
            .groupBy(F.bitmap_bucket_number("at").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
            .collect()  # FILTER_BITS at most
        )
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in parts:
        start = (row["part"] - 1) * len(row["bits"])
        bits[start : start + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def maybe_repeated(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """A mask of the keys (unsigned) that the filter lets through: all repeated ones, few others."""
    at = keys % np.uint64(FILTER_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def key_filter(keys: DataFrame) -> DataFrame:
    """The filter for rows (key long, ...) as a table of bitmaps, FILTER_BITS in all, for ``passes``."""
    at = F.pmod("key", F.lit(FILTER_BITS)) + 1
    parts = keys.select(at.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("filter_part"))
    return stored(parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("filter_bits")), "key_filter")


def passes(df: DataFrame, key: str, parts: DataFrame) -> DataFrame:
    """df with a column ``passes``: true for all rows whose key the filter was made of, and for few others."""
    at = F.pmod(key, F.lit(FILTER_BITS)) + 1
    place = F.bitmap_bit_position(at)
    byte = F.conv(F.hex(F.substring("filter_bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.expr("shiftright(filter_byte, filter_bit)").bitwiseAND(F.lit(1)) == 1, F.lit(False))
    joined = df.join(F.broadcast(parts), F.bitmap_bucket_number(at) == F.col("filter_part"), "left")  # 16 MB at most
    joined = joined.select(*[df[c] for c in df.columns], byte.alias("filter_byte"), place.bitwiseAND(F.lit(7)).cast("int").alias("filter_bit"))
    return joined.withColumn("passes", hit).drop("filter_byte", "filter_bit")
