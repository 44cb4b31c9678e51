"""Periodic runs of words: stretches that repeat one phrase four times or more.

A run with period q holds, for some power of two m from q to 2 q, a whole aligned block of
m words, and the nearest other place of that block's words lies exactly q away. So each
aligned block asks a suffix array for its nearest places to both sides: one wavelet tree
over the array answers that for any range of suffixes. Places this near form an arithmetic
progression, whose step is the candidate period; it is extended to both sides as far as
the text keeps it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roost.llm.byte_bpe import text_batches

#: A run has at least so many words, and so many times its period.
SHORTEST, REPEATS = 6, 4

#: Texts searched together; a longer text is searched by itself.
BLOCK_BYTES = 1 << 20

_WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall

RUN = "array<struct<start:long,length:long,period:long>>"


class SuffixIndex:
    """Suffixes of a sequence in order, and classes of equal substrings of 1, 2, 4 ... symbols.

    ``classes[k][i]`` is the first place in ``order`` of the suffixes that begin with the
    2**k symbols at i, so equal substrings have equal classes. Classes stop at ``longest``
    symbols, or once no two substrings are equal.
    """

    def __init__(self, symbols: np.ndarray, longest: int):
        n = len(symbols)
        self.order = np.argsort(symbols, kind="stable")
        sorted_symbols = symbols[self.order]
        first = np.flatnonzero(np.diff(sorted_symbols, prepend=sorted_symbols[0] - 1))
        sizes = np.diff(first, append=n)
        of = np.full(n + 1, -1, dtype=np.int64)  # the last place stands for the end
        of[self.order] = np.repeat(first, sizes)
        self.classes = [of]
        open_slots = np.flatnonzero(np.repeat(sizes, sizes) > 1)
        while len(open_slots) and 1 << (len(self.classes) - 1) < longest:
            step = 1 << (len(self.classes) - 1)
            at = self.order[open_slots]
            key = of[at] * (n + 1) + of[np.minimum(at + step, n)] + 1
            by_key = np.argsort(key, kind="stable")
            at, key = at[by_key], key[by_key]
            self.order[open_slots] = at
            first = np.flatnonzero(np.diff(key, prepend=-1))
            sizes = np.diff(first, append=len(key))
            of = of.copy()
            of[at] = np.repeat(open_slots[first], sizes)
            self.classes.append(of)
            open_slots = open_slots[np.repeat(sizes, sizes) > 1]

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from a and from b on are equal, where a < b."""
        a, b, far = a.copy(), b.copy(), np.zeros(len(a), dtype=np.int64)
        for k in reversed(range(len(self.classes))):
            step = (self.classes[k][a] == self.classes[k][b]).astype(np.int64) << k
            a, b, far = a + step, b + step, far + step
        return far

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols right before a and right before b are equal, where a < b."""
        a, b, far = a.copy(), b.copy(), np.zeros(len(a), dtype=np.int64)
        for k in reversed(range(len(self.classes))):
            of, inside = self.classes[k], a >= 1 << k
            step = (inside & (of[a - (inside << k)] == of[b - (inside << k)])).astype(np.int64) << k
            a, b, far = a - step, b - step, far + step
        return far


class WaveletTree:
    """Ranks and ordered picks among values[lo:hi], for many ranges at once."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(max(1, int(len(values)).bit_length()))):
            ones = values >> bit & 1
            zeros_before = np.append(0, np.cumsum(1 - ones)).astype(np.int32)
            self._levels.append((bit, zeros_before))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def count_below(self, lo: np.ndarray, hi: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many of values[lo:hi] are less than limit."""
        below = np.zeros(len(lo), dtype=np.int64)
        for bit, zeros in self._levels:
            zero_lo, zero_hi = zeros[lo], zeros[hi]
            one = limit >> bit & 1 == 1
            below += np.where(one, zero_hi - zero_lo, 0)
            lo = np.where(one, zeros[-1] + lo - zero_lo, zero_lo)
            hi = np.where(one, zeros[-1] + hi - zero_hi, zero_hi)
        return below

    def pick(self, lo: np.ndarray, hi: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value with this rank, from 0, among values[lo:hi] in rising order."""
        value = np.zeros(len(lo), dtype=np.int64)
        for bit, zeros in self._levels:
            zero_lo, zero_hi = zeros[lo], zeros[hi]
            one = rank >= zero_hi - zero_lo
            rank = np.where(one, rank - (zero_hi - zero_lo), rank)
            value |= one.astype(np.int64) << bit
            lo = np.where(one, zeros[-1] + lo - zero_lo, zero_lo)
            hi = np.where(one, zeros[-1] + hi - zero_hi, zero_hi)
        return value


def find_runs(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run, by start.

    Several texts are searched at once if a symbol of its own ends each of them; ``longest``
    is the length of the longest text.
    """
    index = SuffixIndex(symbols, longest // 2 + 1)
    tree = None
    found = [np.empty((3, 0), dtype=np.int64)]
    for k in range(1, len(index.classes)):
        block = np.arange(0, len(symbols), 1 << k)
        lo = index.classes[k][block]
        hi = lo + np.bincount(index.classes[k][:-1], minlength=len(symbols))[lo]
        repeated = hi - lo > 1
        block, lo, hi = block[repeated], lo[repeated], hi[repeated]
        if not len(block):
            continue
        tree = tree or WaveletTree(index.order)
        rank = tree.count_below(lo, hi, block)
        later, earlier = rank + 1 < hi - lo, rank > 0
        after = tree.pick(lo[later], hi[later], rank[later] + 1)
        before = tree.pick(lo[earlier], hi[earlier], rank[earlier] - 1)
        left = np.concatenate([block[later], before])
        right = np.concatenate([after, block[earlier]])
        near = right - left <= 1 << k
        left, right = left[near], right[near]
        start = left - index.common_before(left, right)
        found.append(np.stack([start, right + index.common_after(left, right), right - left]))
    start, end, period = np.concatenate(found, axis=1)
    long = end - start >= np.maximum(SHORTEST, REPEATS * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # the same stretch also repeats every two, three ... periods: the smallest is its period
    new = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _runs_of_texts(texts: Sequence[str | None]) -> tuple[list[int], list[list[dict]], list[str]]:
    """Word count, runs and the text without repetitions, for each text."""
    split = [_WORDS(text or "") for text in texts]
    numbers: dict[str, int] = {}
    symbols = np.empty(sum(map(len, split)) + len(split), dtype=np.int64)
    first, at = [], 0
    for i, words in enumerate(split):
        first.append(at)
        symbols[at : at + len(words)] = [numbers.setdefault(word, len(numbers)) for word in words]
        symbols[at + len(words)] = -1 - i  # ends this text only
        at += len(words) + 1
    start, end, period = find_runs(symbols, max(map(len, split)))
    owner = np.searchsorted(first, start, side="right") - 1
    runs: list[list[dict]] = [[] for _ in split]
    kept: dict[int, np.ndarray] = {}
    for i, a, b, q in zip(owner.tolist(), start.tolist(), end.tolist(), period.tolist(), strict=True):
        a, b = a - first[i], b - first[i]
        runs[i].append({"start": a, "length": b - a, "period": q})
        kept.setdefault(i, np.ones(len(split[i]), dtype=bool))[a + q : b] = False
    for i, keep in kept.items():
        split[i] = [split[i][j] for j in np.flatnonzero(keep)]
    sizes = np.diff(first, append=at) - 1
    return sizes.tolist(), runs, [" ".join(words) for words in split]


def find_repetitions(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs of words, and its text with each phrase said once.

    Returns doc_id, n_words, runs (start, length and period in words, by start then period)
    and collapsed: the words outside of runs and the first period of each run, joined by
    single spaces. Words are what stands between spaces and tab, line feed, vertical tab, form feed and carriage return, compared as
    written. Null and empty texts have no words and no runs; repeated doc_ids are treated
    each for itself; an empty table gives no rows; other columns are ignored.
    """
    kept = docs.select("doc_id", "text")
    schema = T.StructType(
        [kept.schema["doc_id"], *T._parse_datatype_string(f"n_words long, runs {RUN}, collapsed string")]
    )
    runs_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_batches(whole, "text", BLOCK_BYTES):
                if len(batch):
                    n_words, runs, collapsed = _runs_of_texts(batch["text"].to_pylist())
                    columns = [batch["doc_id"], pa.array(n_words), pa.array(runs, type=runs_type), pa.array(collapsed)]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return kept.mapInArrow(run, schema)


def strongest(runs: Column) -> Column:
    """The run with the most repeats, compared exactly; of equal ones the first. Null without runs."""

    def stronger(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(more, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), stronger)


def run_list(runs: Column) -> Column:
    """``start,length,period`` of each run on a line of its own."""
    line = F.transform(runs, lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return F.array_join(line, "")
