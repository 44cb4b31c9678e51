"""Hard negatives: for each anchor vector, the best-scoring others that are not of its label.

Vectors are sorted along a Hilbert curve and stored in blocks of neighbours, each with the
least and greatest value of every dimension. From these alone, interval arithmetic bounds
the scores that an anchor can reach in a block; a block is compared only with anchors that
have a window of scores it can still add to. Anchors go to the blocks in groups of a fixed
size, so no pair of vectors is ever shuffled: tasks return each window's best rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roost.llm.shared import short_shuffles, stored
from roost.sources.tables import fresh_folder

#: Vectors in a block, and anchors sent to all tasks at once.
BLOCK_ROWS, ANCHORS_AT_ONCE = 1024, 16_384

#: Anchors compared with a block in one product, which bounds its memory.
_TILE = 2048
_KEY_BYTES = 32
#: Quantised components beyond this count as this, so that scores fit 64 bits up to 512 dimensions.
_MOST = 1 << 27

ROWS = "vec_id long, label long, anchor boolean, components array<int>, curve binary"
BLOCKS = "vec_id array<long>, label array<long>, anchor array<boolean>, components array<int>, low array<int>, high array<int>"


def hilbert_keys(grid: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of rows of ``bits``-bit coordinates, as rows of big-endian bytes.

    The transposed form of the curve: exchange and invert lower bits from the highest bit
    down, then Gray-encode across dimensions.
    """
    x = grid.T.copy()
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for axis in x:
            invert = axis >> bit & 1 == 1
            swap = np.where(invert, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(invert, below, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros_like(x[-1])
    for bit in range(1, bits):
        flip ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    planes = np.stack([x >> bit & 1 for bit in reversed(range(bits))])  # bit, dimension, row
    return np.packbits(planes.reshape(-1, x.shape[1]).T.astype(np.uint8), axis=1)


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with 0; null components become NaN."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), dimensions))
    rows[np.arange(dimensions) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def store_blocks(vectors: DataFrame, anchor: Column, scale: int) -> DataFrame:
    """Write the usable vectors in blocks along the curve, with the range of each dimension."""
    usable = vectors.where("label IS NOT NULL AND embedding IS NOT NULL").select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), anchor.alias("anchor"), "embedding"
    )
    dimensions = max(1, usable.agg(F.max(F.size("embedding"))).head()[0] or 0)
    bits = max(1, min(8, _KEY_BYTES * 8 // dimensions))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["embedding"], dimensions)
            finite = np.isfinite(rows).all(axis=1)
            kept, rows = batch.filter(pa.array(finite)), rows[finite]
            whole = np.clip(np.floor(rows * scale), -_MOST, _MOST)
            spread = np.sqrt((whole**2).mean(axis=1, keepdims=True)) + 1e-9
            grid = np.clip((whole / spread + 3) / 6 * (1 << bits), 0, (1 << bits) - 1).astype(np.int64)
            keys = [key.tobytes() for key in hilbert_keys(grid, bits)[:, :_KEY_BYTES]]
            ends = np.arange(0, rows.size + 1, dimensions, dtype=np.int32)
            components = pa.ListArray.from_arrays(ends, whole.astype(np.int32).ravel())
            columns = [kept["vec_id"], kept["label"], kept["anchor"], components, pa.array(keys, type=pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "anchor", "components", "curve"])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                flat = part["components"].flatten()
                rows = flat.to_numpy().reshape(-1, dimensions)
                lists = [part["vec_id"], part["label"], part["anchor"], flat, rows.min(axis=0), rows.max(axis=0)]
                columns = [pa.ListArray.from_arrays([0, len(values)], values) for values in lists]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "anchor", "components", "low", "high"])

    # equal vectors are dealt out by vec_id, so that one common vector does not fill one task
    order = ["curve", F.xxhash64("vec_id", F.monotonically_increasing_id())]
    placed = usable.mapInArrow(place, ROWS).repartitionByRange(*order).sortWithinPartitions("curve")
    blocks = placed.mapInArrow(block, BLOCKS)
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()), "vector_blocks")


@dataclass
class Windows:
    """Scores that anchors look for: up to ``most`` rows in each range ``low`` to ``high``."""

    vectors: np.ndarray  # anchor, dimension
    label: np.ndarray
    block: np.ndarray  # where the anchor itself stands
    place: np.ndarray
    low: np.ndarray  # window, anchor
    high: np.ndarray
    same_label: bool
    most: int


class BestRows:
    """The best rows seen so far of every window: highest score first, then smallest vec_id."""

    def __init__(self, windows: Windows):
        self._most = windows.most
        self._rows = np.empty((3, 0), dtype=np.int64)  # window number, score, vec_id
        self.floor = windows.low.astype(np.float64)  # lower scores cannot enter any more

    def add(self, window: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        window, score, vec_id = np.concatenate([self._rows, np.stack([window, score, vec_id])], axis=1)
        order = np.lexsort((vec_id, -score, window))
        window, score, vec_id = window[order], score[order], vec_id[order]
        first = np.searchsorted(window, window)
        rank = np.arange(len(window)) - first
        kept = rank < self._most
        self._rows = np.stack([window[kept], score[kept], vec_id[kept]])
        last = rank == self._most - 1
        self.floor.reshape(-1)[window[last]] = score[last]

    def table(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in self._rows], names=["window", "score", "vec_id"])


def _product_type(rows: np.ndarray, vectors: np.ndarray) -> type:
    """The fastest number type in which every inner product is exact."""
    size = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1).max() * (vectors.astype(np.float64) ** 2).sum(axis=1).max())
    return np.float32 if size < 1 << 23 else np.float64 if size < 1 << 52 else np.int64


def _search_block(block: dict, windows: Windows, best: BestRows) -> None:
    """Add the rows of a block to the windows that they fall into."""
    vec_id, label = np.array(block["vec_id"]), np.array(block["label"])
    rows = np.array(block["components"], dtype=np.int32).reshape(len(vec_id), -1)
    low, high = np.array(block["low"], dtype=np.float64), np.array(block["high"], dtype=np.float64)
    kind = _product_type(rows, windows.vectors)
    rising, falling = np.maximum(windows.vectors, 0), np.minimum(windows.vectors, 0)
    slack = 0 if kind is not np.int64 else np.inf  # beyond exact floats nothing is ruled out
    most, least = rising @ high + falling @ low + slack, rising @ low + falling @ high - slack
    useful = ((most >= best.floor) & (least <= windows.high) & (windows.low <= windows.high)).any(axis=0)
    if label.min() == label.max():
        useful &= (windows.label == label[0]) == windows.same_label
    useful = np.flatnonzero(useful)
    for at in range(0, len(useful), _TILE):
        anchors = useful[at : at + _TILE]
        scores = rows.astype(kind) @ windows.vectors[anchors].astype(kind).T
        allowed = (label[:, None] == windows.label[anchors]) == windows.same_label
        own = np.flatnonzero(windows.block[anchors] == block["block"])
        allowed[windows.place[anchors[own]], own] = False
        for number, (floor, ceiling) in enumerate(zip(best.floor[:, anchors], windows.high[:, anchors], strict=True)):
            fits = allowed & (scores >= floor) & (scores <= ceiling)
            if np.count_nonzero(fits) > 4 * windows.most * len(anchors) and len(rows) > windows.most:
                # many at first: keep what reaches the best few of this block
                within = np.where(fits, scores, np.iinfo(np.int64).min).astype(np.float64)
                fits &= within >= np.partition(within, -windows.most, axis=0)[-windows.most]
            row, column = np.nonzero(fits)
            if len(row):
                best.add(number * windows.low.shape[1] + anchors[column], scores[row, column].astype(np.int64), vec_id[row])


def search(blocks: DataFrame, windows: Windows) -> DataFrame:
    """The best rows (window, rank, score, vec_id) of every window over all blocks."""
    sent = blocks.sparkSession.sparkContext.broadcast(windows)  # ANCHORS_AT_ONCE anchors or so

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows(sent.value)
        for batch in batches:
            for row in range(len(batch)):
                block = {name: batch[name][row] for name in batch.schema.names}
                _search_block({k: v.as_py() if k == "block" else v.values.to_numpy() for k, v in block.items()}, sent.value, best)
        yield best.table()

    columns = ["block", "vec_id", "label", "components", "low", "high"]
    found = blocks.select(*columns).mapInArrow(run, "window long, score long, vec_id long")
    order = Window.partitionBy("window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= windows.most)


def _anchors(blocks: DataFrame) -> DataFrame:
    """The anchors with their place in the blocks, stored in groups of about ANCHORS_AT_ONCE."""
    one = F.posexplode(F.arrays_zip("vec_id", "label", "anchor")).alias("place", "row")
    size = F.size("low")
    found = blocks.select("block", "low", "components", one).where("row.anchor").select(
        "block", "place", "row.vec_id", "row.label", F.slice("components", F.col("place") * size + 1, size).alias("components")
    )
    return stored(found, "anchors")


def mine(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """Hard negatives for every anchor and each of its best positives.

    Components count as floor(scale * x), and a score is the inner product of two vectors.
    An anchor's positives are the best other rows of its label; the negatives of one are the
    best rows of other labels that score between the two percentages of the positive's score.
    Higher scores come first, then smaller vec_ids. Returns anchor_id, positive_id, rank (from
    1), negative_id, positive_score and negative_score; anchors without positives, or whose
    positives score below 0, have no rows.

    ``vectors`` has vec_id, embedding and label; other columns are ignored. Rows with a null
    label or vector or with a component that is null or not finite take no part. Shorter
    vectors count as filled up with 0. Rows that share a vec_id are rows of their own, also
    as anchors. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    blocks = store_blocks(vectors, anchor, scale)
    anchors = _anchors(blocks)
    groups = -(-anchors.count() // ANCHORS_AT_ONCE) or 1
    folder = fresh_folder(spark, "hard_negatives")
    for group in range(groups):
        chosen = anchors.where(F.pmod(F.xxhash64("block", "place"), F.lit(groups)) == group)
        rows = chosen.toArrow()  # about ANCHORS_AT_ONCE rows
        found = _mine_group(blocks, rows, positives, negatives, percent)
        with short_shuffles(spark):
            found.write.mode("append").parquet(f"{folder}/data")
    return spark.read.schema(found.schema).parquet(f"{folder}/data")


def _mine_group(blocks: DataFrame, anchors: pa.Table, positives: int, negatives: int, percent: tuple[int, int]) -> DataFrame:
    spark, n = blocks.sparkSession, len(anchors)
    components = anchors["components"].combine_chunks()
    vectors = components.flatten().to_numpy().reshape(n, -1) if n else np.zeros((0, 1))
    of_anchor = [anchors[name].to_numpy() for name in ("label", "block", "place")]
    limits = np.iinfo(np.int64)
    everything = Windows(
        vectors, *of_anchor, np.full((1, n), limits.min), np.full((1, n), limits.max), same_label=True, most=positives
    )
    best = search(blocks, everything).toArrow()  # ``positives`` rows for each anchor
    at = (best["rank"].to_numpy() - 1, best["window"].to_numpy())
    score, low, high = np.zeros((positives, n), dtype=np.int64), np.ones((positives, n), dtype=np.int64), np.zeros((positives, n), dtype=np.int64)
    score[at] = best["score"].to_numpy()
    low[at], high[at] = -(-percent[0] * score[at] // 100), percent[1] * score[at] // 100
    hard = search(blocks, Windows(vectors, *of_anchor, low, high, same_label=False, most=negatives))
    pairs = pa.table(
        {
            "window": at[0] * n + at[1],
            "anchor_id": anchors["vec_id"].take(pa.array(at[1])),
            "positive_id": best["vec_id"],
            "positive_score": best["score"],
        }
    )
    return hard.join(F.broadcast(spark.createDataFrame(pairs)), "window").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
