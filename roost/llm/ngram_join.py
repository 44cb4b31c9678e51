"""Documents whose sets of word shingles are similar, joined exactly at any scale.

Similar sets must share a shingle among the rarest of each, so only those few become keys.
Under one key, sets of one size band form a tile. Each set carries a bitmap of hashed shingles:
bits in which two bitmaps differ belong to shingles that only one set has, which bounds the
overlap from above. Pairs that pass the bound are settled by intersecting the sorted sets.

First every set of a tile is compared with one of them, which joins most groups of copies at a
cost in proportion to their size. Then, under each key, the sets outside its largest group are
compared with those of other groups, so that no link between groups is lost. There a small bitmap
settles most pairs inside the join, before they become rows. Each set's closest partner in every
other group is settled first; that joins most groups, and only pairs still apart are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roost.llm import wordhash
from roost.llm.components import connected_components
from roost.llm.repeats import maybe_repeated, repeated_keys
from roost.llm.shared import short_shuffles, stored

#: Similar means intersection / union of at least this many hundredths.
SIMILARITY = 75
#: A shingle that is a key of so many sets counts as common and moves behind the rarer ones.
COMMON = 64
#: Common shingles sent to the tasks, the most common first; the rest only make larger tiles.
MOST_COMMON = 500_000
#: Size of the bitmap by which most pairs of sets under one key are told apart while they are joined.
SKETCH_LONGS = 4


class Order:
    """The order in which a set's shingles become keys: common ones last, by hash otherwise."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray):
        order = np.argsort(shingles)
        self._common, self._class = shingles[order], np.log2(counts[order]).astype(np.int64)

    def keys(self, ordered: np.ndarray) -> np.ndarray:
        """The first shingles, enough that a similar set has one of its own first ones among them."""
        n = len(ordered)
        size = n - -(-SIMILARITY * n // 100) + 1 if n else 0
        if n and len(self._common):
            at = np.minimum(np.searchsorted(self._common, ordered), len(self._common) - 1)
            common = self._common[at] == ordered
            if common.any():
                ordered = ordered[np.argsort(np.where(common, self._class[at], 0), kind="stable")]
        return ordered[:size]


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[int], list[bool]]]:
    """Some rows at a time, their shingle sets, the sets' names, and whether a set is new to this task."""
    seen: set[int] = set()
    for batch in batches:
        for block in wordhash.blocks(batch["text"]):
            sets = list(wordhash.shingle_sets(block))
            names = [xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets]
            new = []
            for name, found in zip(names, sets, strict=True):
                new.append(bool(len(found)) and name not in seen)
                if len(seen) < 200_000:
                    seen.add(name)
            yield batch.slice(block.start, len(block)), sets, names, new


def _key_counts(docs: DataFrame, order: Order) -> DataFrame:
    """(key, n): how many sets have each key; copies within a task count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets, _, new in _sets(batches):
            keys = np.concatenate([np.empty(0, np.uint64), *[order.keys(s) for s, n in zip(sets, new, strict=True) if n]])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])

    return docs.select("text").mapInArrow(run, "key long").groupBy("key").agg(F.count(F.lit(1)).alias("n"))


def _common_shingles(docs: DataFrame) -> Order:
    nothing = np.empty(0, np.uint64)
    counts = _key_counts(docs, Order(nothing, nothing)).where(F.col("n") >= COMMON)
    with short_shuffles(docs.sparkSession):
        rows = counts.orderBy(F.desc("n"), "key").limit(MOST_COMMON).collect()
    return Order(np.array([r["key"] for r in rows], np.int64).view(np.uint64), np.array([r["n"] for r in rows], np.float64))


def bitmap(ordered: np.ndarray) -> np.ndarray:
    """Hashed shingles as bits; between two and four bits for each, always a power of two."""
    bits = np.zeros(max(64, 2 << len(ordered).bit_length()), dtype=np.uint8)
    bits[(ordered % np.uint64(len(bits))).astype(np.int64)] = 1
    return np.packbits(bits)


def sketch(ordered: np.ndarray) -> np.ndarray:
    """A bitmap of fixed size, each bit telling whether an odd number of shingles fall on it."""
    odd = np.bincount((ordered % np.uint64(64 * SKETCH_LONGS)).astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def most_shared(a: np.ndarray, n_a: int, b: np.ndarray, n_b: int) -> int:
    """The largest overlap that two sets of these bitmaps and sizes can have."""
    while len(a) != len(b):  # fold the longer one
        a, b = (a, b) if len(a) > len(b) else (b, a)
        a = a[: len(a) // 2] | a[len(a) // 2 :]
    return min(n_a, n_b, (n_a + n_b - int(np.bitwise_count(a ^ b).sum())) // 2)


def _profiles(docs: DataFrame, order: Order, repeated: np.ndarray) -> DataFrame:
    """Every document's set size and set name; sets with a repeated key also have their contents."""
    shared = docs.sparkSession.sparkContext.broadcast(repeated)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets, names, new in _sets(batches):
            keys: list = []
            for found, is_new in zip(sets, new, strict=True):
                own = order.keys(found) if is_new else found[:0]
                keys.append(own[maybe_repeated(shared.value, own)])
            lists = lambda arrays: pa.array([a.view(np.int64) if a is not None else None for a in arrays], pa.list_(pa.int64()))
            columns = [
                batch["doc_id"],
                batch["text_key"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array(names, np.uint64).view(np.int64)),
                lists([k if len(k) else None for k in keys]),
                pa.array([bitmap(s).tobytes() if len(k) else None for s, k in zip(sets, keys, strict=True)], pa.binary()),
                lists([sketch(s) if len(k) else None for s, k in zip(sets, keys, strict=True)]),
                lists([s if len(k) else None for s, k in zip(sets, keys, strict=True)]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n", "name", "keys", "bitmap", "sketch", "shingles"])

    schema = "doc_id long, text_key long, n long, name long, keys array<long>, bitmap binary, sketch array<long>, shingles array<long>"
    return docs.mapInArrow(run, schema)


def _sizes_fit(a: Column, b: Column) -> Column:
    """Whether sets of these sizes can be similar at all."""
    return F.least(a, b) * (100 + SIMILARITY) >= (a + b) * SIMILARITY


def _differing_bits() -> Column:
    """How many sketch bits differ; each stands for a shingle that only one set has."""
    differing = [F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("sketch_2")[i])) for i in range(SKETCH_LONGS)]
    return sum(differing[1:], differing[0])


def _sketches_fit() -> Column:
    """Whether sets with so many differing bits can be similar."""
    return _differing_bits() * (100 + SIMILARITY) <= (F.col("n") + F.col("n_2")) * (100 - SIMILARITY)


def _similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of set names whose exact overlap is large enough.

    Only pairs that pass the bound from their bitmaps have their contents fetched.
    """
    maps = stored(sets.select("name", "n", "bitmap").dropDuplicates(["name"]), "bitmaps")
    sides = pairs.distinct()
    for side in ("a", "b"):
        named = maps.select(F.col("name").alias(side), F.col("n").alias(f"n_{side}"), F.col("bitmap").alias(f"map_{side}"))
        sides = sides.join(named, side)

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = [[np.frombuffer(m.as_buffer(), np.uint8) for m in batch[c]] for c in ("map_a", "map_b")]
            sizes = [batch[c].to_pylist() for c in ("n_a", "n_b")]
            keep = [
                most_shared(x, n, y, m) * (100 + SIMILARITY) >= (n + m) * SIMILARITY
                for x, y, n, m in zip(*maps, *sizes, strict=True)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = sides.select("a", "b", "n_a", "n_b", "map_a", "map_b")
    pairs = stored(sides.mapInArrow(bound, "a long, b long"), "set_pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key"), F.lit(2).alias("n")).distinct()
    bits = sets.sparkSession.sparkContext.broadcast(repeated_keys(wanted))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["name"].to_numpy().view(np.uint64)
            yield batch.filter(pa.array(maybe_repeated(bits.value, names)))

    # a filter of fixed size, so that the contents of other sets are never shuffled
    contents = sets.select("name", "shingles").mapInArrow(choose, "name long, shingles array<long>").dropDuplicates(["name"])
    left = contents.select(F.col("name").alias("a"), F.col("shingles").alias("left"))
    right = contents.select(F.col("name").alias("b"), F.col("shingles").alias("right"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                x, y = left.values.to_numpy(), right.values.to_numpy()
                overlap = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * overlap >= SIMILARITY * (len(x) + len(y) - overlap))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return stored(pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long"), "links")


def link_sets(sets: DataFrame) -> DataFrame:
    """(node, root) over set names: the groups in which similar sets are linked, directly or not."""
    band = F.floor(F.log("n") / F.log(F.lit(100 / SIMILARITY))).cast("int")
    tiles = stored(sets.select(F.explode("keys").alias("key"), band.alias("band"), "name", "n"), "tiles")
    heads = tiles.groupBy("key", "band").agg(F.min("name").alias("head"), F.max("name").alias("last")).where("head <> last")
    first = tiles.join(heads, ["key", "band"]).where("name <> head").select(F.col("head").alias("a"), F.col("name").alias("b"))
    groups = connected_components(_similar_pairs(first, sets))

    near = _pairs_between(tiles, groups, sets)
    closest = near.groupBy("a", "root_b").agg(F.min(F.struct("bits", "b")).alias("b")).select("a", "b.b")
    stars = lambda groups: groups.select(F.col("node").alias("a"), F.col("root").alias("b"))
    groups = connected_components(stars(groups).unionByName(_similar_pairs(closest, sets)))
    for side in ("a", "b"):
        roots = groups.select(F.col("node").alias(side), F.col("root").alias(f"now_{side}"))
        near = near.join(roots, side, "left")
    apart = near.where(F.coalesce("now_a", "a") != F.coalesce("now_b", "b")).join(closest, ["a", "b"], "left_anti")
    return connected_components(stars(groups).unionByName(_similar_pairs(apart.select("a", "b"), sets)))


def _pairs_between(tiles: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, root_b, bits): pairs of sets under one key, in different groups, that may be similar.

    Sets of a key's largest group are only met by those outside it, never by each other.
    """
    grouped = tiles.join(groups, tiles["name"] == groups["node"], "left").select(
        "key", "name", "n", F.coalesce("root", "name").alias("root")
    )
    sizes = grouped.groupBy("key", "root").agg(F.count(F.lit(1)).alias("size"))
    mixed = sizes.groupBy("key").agg(F.max(F.struct("size", "root")).alias("largest"), F.count(F.lit(1)).alias("groups"))
    mixed = stored(mixed.where("groups > 1").select("key", F.col("largest.root").alias("main")), "mixed_keys")
    sketches = sets.select("name", "sketch").dropDuplicates(["name"])
    members = stored(grouped.join(mixed, "key").join(sketches, "name"), "mixed_tiles")
    others = members.select("key", *[F.col(c).alias(f"{c}_2") for c in ("name", "n", "root", "sketch")])
    pairs = members.where("root <> main").join(others, "key")
    pairs = pairs.where("root <> root_2 AND (root_2 = main OR name < name_2)").where(_sizes_fit(F.col("n"), F.col("n_2")) & _sketches_fit())
    pairs = pairs.select(F.col("name").alias("a"), F.col("name_2").alias("b"), F.col("root_2").alias("root_b"), _differing_bits().alias("bits"))
    return stored(pairs.distinct(), "near_sets")


def group_similar(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, text_key) of every document.

    n_shingles is the size of the set of five-word shingles; fewer words count as one shingle.
    component_id is the smallest doc_id that links of similar sets reach. A document without
    words, or with a null text, has an empty set and stays alone. Repeated rows are returned
    each; null doc_ids take part and never are the smallest. text_key is xxhash64(text), for joins
    back to tables that repeat doc_ids. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    order = _common_shingles(docs)
    profiles = stored(_profiles(docs, order, repeated_keys(_key_counts(docs, order))), "shingle_sets")
    groups = stored(link_sets(profiles.where("keys IS NOT NULL")), "set_groups")
    labelled = profiles.select("doc_id", "text_key", "n", "name").join(groups, F.col("name") == groups["node"], "left")
    labelled = labelled.select("doc_id", "text_key", "n", F.coalesce("root", "name").alias("root"))
    smallest = stored(labelled.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id")), "group_ids")
    return labelled.join(smallest, (labelled["root"] == smallest["root"]) & (labelled["n"] > 0), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "text_key"
    )
