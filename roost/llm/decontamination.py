"""Documents that hold benchmark items, also reordered, found by greedy string tiling.

Every run of five words of a document is looked up among those of the benchmark (Karp-Rabin
hashes). Where some are shared, the longest common runs are marked again and again, without
overlap in either text, until none of five words is left. An item counts as leaked if enough
of its words are marked within one stretch of the document, in whatever order its parts appear.
Of a short item nearly all words must be, since a common phrase covers half of it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roost.llm import wordhash

LEAST_RUN = 5
#: The share of an item's words that must be marked, by the number of its words; between these in proportion.
LEAST_COVERAGE = {10: 0.9, 15: 0.5}
#: Length of the stretch that the marks must lie in, as a multiple of the item's.
STRETCH = 3
#: Benchmark text sent to the tasks at once; a larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20

_LEAKS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("coverage", T.DoubleType())]))


class Items:
    """Benchmark items with an index of their word runs."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        self.ids, self.sizes = ids, []
        runs, item, place = [], [], []
        for block in wordhash.blocks(pa.array(texts, pa.string())):
            for a, b in zip(block.first[:-1], block.first[1:], strict=True):
                if b - a >= LEAST_RUN:
                    own = wordhash.shingles(block.words[a:b], LEAST_RUN)
                    runs.append(own)
                    item.append(np.full(len(own), len(self.sizes)))
                    place.append(np.arange(len(own)))
                self.sizes.append(int(b - a))
        order = np.argsort(np.concatenate(runs), kind="stable") if runs else []
        self.runs = np.concatenate(runs)[order] if runs else np.empty(0, np.uint64)
        self.item = np.concatenate(item)[order] if runs else np.empty(0, np.int64)
        self.place = np.concatenate(place)[order] if runs else np.empty(0, np.int64)

    def leaks(self, words: np.ndarray) -> list[tuple[int, float]]:
        """Items of which a text with these words covers enough: (item_id, covered share)."""
        if len(words) < LEAST_RUN or not len(self.runs):
            return []
        own = wordhash.shingles(words, LEAST_RUN)
        low = np.searchsorted(self.runs, own)
        shared = np.flatnonzero(self.runs[np.minimum(low, len(self.runs) - 1)] == own)
        if not len(shared):
            return []
        low = low[shared]
        times = np.searchsorted(self.runs, own[shared], side="right") - low
        at = np.repeat(shared, times)
        hit = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        found = []
        for i in np.unique(self.item[hit]):
            mine = self.item[hit] == i
            least = np.interp(self.sizes[i], list(LEAST_COVERAGE), list(LEAST_COVERAGE.values()))
            share = most_tiled_words(at[mine], self.place[hit][mine], self.sizes[i], least * self.sizes[i]) / self.sizes[i]
            if share >= least:
                found.append((self.ids[i], share))
        return found


def most_tiled_words(here: np.ndarray, there: np.ndarray, size: int, least: float) -> int:
    """Most words marked within one stretch of the text, for an item of ``size`` words; 0 if under ``least``.

    here is in ascending order. Stretches begin where a shared run does.
    """
    runs = here * (size + 1) + there
    most, done = 0, 0
    for start in np.unique(here[~np.isin(runs - size - 2, runs)]):
        a, b = np.searchsorted(here, [start, start + STRETCH * size - LEAST_RUN + 1])
        if b > done and len(np.unique(there[a:b, None] + np.arange(LEAST_RUN))) >= max(least, most + 1):
            most = max(most, tiled_words(here[a:b], there[a:b]))
        done = b
    return most if most >= least else 0


def tiled_words(here: np.ndarray, there: np.ndarray) -> int:
    """Words marked by greedy tiling, from the starts of all shared runs of LEAST_RUN words."""
    order = np.lexsort((here, here - there))
    here, there = here[order], there[order]
    breaks = np.flatnonzero((np.diff(here - there) != 0) | (np.diff(here) != 1)) + 1
    tiles = []
    for a, b in zip([0, *breaks], [*breaks, len(here)], strict=True):
        heapq.heappush(tiles, (-int(b - a + LEAST_RUN - 1), int(here[a]), int(there[a])))
    marked_here: set[int] = set()
    marked_there: set[int] = set()
    while tiles:
        size, i, j = heapq.heappop(tiles)
        free = [i + k not in marked_here and j + k not in marked_there for k in range(-size)]
        if all(free):
            marked_here.update(range(i, i - size))
            marked_there.update(range(j, j - size))
            continue
        start = None
        for k, is_free in enumerate([*free, False]):
            if is_free and start is None:
                start = k
            elif not is_free and start is not None:
                if k - start >= LEAST_RUN:
                    heapq.heappush(tiles, (start - k, i + start, j + start))
                start = None
    return len(marked_there)


def find_leaks(docs: DataFrame, benchmark: DataFrame, leaks: str = "benchmark_leaks") -> DataFrame:
    """Add an array of the benchmark items (item_id, coverage) that each text holds.

    A null or empty text holds none, nor does any text hold an item under five words. Other
    columns stay; one named like ``leaks`` is replaced.
    """
    kept = docs.drop(leaks)
    schema = T.StructType([*kept.schema, T.StructField(leaks, _LEAKS)])
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // BLOCK_BYTES
    result = kept.withColumn(leaks, F.array().cast(_LEAKS))
    for part in range(n_blocks):
        mine = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == part)
        rows = mine.select("item_id", "text").orderBy("item_id", "text").collect()  # BLOCK_BYTES or so
        items = docs.sparkSession.sparkContext.broadcast(Items([r[0] for r in rows], [r[1] for r in rows]))

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for block in wordhash.blocks(batch["text"]):
                    for a, b in zip(block.first[:-1], block.first[1:], strict=True):
                        found.append([{"item_id": i, "coverage": c} for i, c in items.value.leaks(block.words[a:b])])
                before = batch[leaks].to_pylist()
                both = pa.array([x + y for x, y in zip(before, found, strict=True)], batch.schema.field(leaks).type)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], both], names=schema.names)

        result = result.mapInArrow(run, schema)
    return result
