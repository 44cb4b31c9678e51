"""Repeated runs of lines, kept where they first appear and deleted everywhere else.

Winnowing: a window is a shortest stretch of neighbouring lines with LEAST_WORDS words or more,
and the line with the smallest hash in it is its fingerprint. Equal windows have equal minima,
so a window without a repeated minimum is unique and goes no further. The others are joined by
the hash of all their lines with the first place in the corpus that has the same ones; a common
short line therefore never hides a longer run. Every window inside a repeated run matches too,
so a match is extended both ways by the windows that it touches, without a look at other texts.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roost.llm.repeats import key_filter, passes
from roost.llm.shared import stored

LEAST_WORDS = 20

_RUNS = "array<struct<start:int,stop:int>>"


def stretches(words: list[int]) -> list[tuple[int, int]]:
    """(start, stop) of the stretches of LEAST_WORDS words that are shortest from their first or their last line.

    Those inside a longer run cover all its lines. None begins or ends with a blank line.
    """
    full = [i for i, n in enumerate(words) if n]
    found, total, start = set(), 0, 0
    for last in full:
        total += words[last]
        while total >= LEAST_WORDS:
            found.add((full[start], last + 1))
            total -= words[full[start]]
            start += 1
        if start:
            found.add((full[start - 1], last + 1))
    return sorted(found)


def minimum(hashes: list[int], words: list[int], start: int, stop: int) -> int:
    """The line with the smallest hash in a window, the last one of equals; blank lines don't count."""
    return min((i for i in range(start, stop) if words[i]), key=lambda i: (hashes[i], -i))


def _windows(docs: DataFrame) -> DataFrame:
    """One row for each window: its place, the hash of its lines and its smallest line hash.

    ``chosen`` is true for the first of the windows that share a minimum, so that each minimum counts once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, stops, prints, least, chosen = (array(kind) for kind in "iiiqqb")
            for row, text in enumerate(batch["text"]):
                lines = [line.strip() for line in (text.as_py() or "").encode().split(b"\n")]
                hashes = array("q", (xxhash.xxh3_64_intdigest(line) - (1 << 63) for line in lines))
                words = [line.count(b" ") + 1 if line else 0 for line in lines]
                data, before = hashes.tobytes(), -1
                for start, stop in stretches(words):
                    at = minimum(hashes, words, start, stop)
                    rows.append(row)
                    starts.append(start)
                    stops.append(stop)
                    prints.append(xxhash.xxh3_64_intdigest(data[8 * start : 8 * stop]) - (1 << 63))
                    least.append(hashes[at])
                    chosen.append(at != before)
                    before = at
            keys = [batch[c].take(pa.array(rows, pa.int32())) for c in ("doc_id", "text_key")]
            ends = [pa.array(x, pa.int32()) for x in (starts, stops)]
            hashed = [pa.array(x, pa.int64()) for x in (prints, least)]
            names = ["doc_id", "text_key", "start", "stop", "print", "least", "chosen"]
            yield pa.RecordBatch.from_arrays([*keys, *ends, *hashed, pa.array(chosen, pa.int8()).cast(pa.bool_())], names)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, start int, stop int, print long, least long, chosen boolean"
    return docs.select("doc_id", "text_key", "text").mapInArrow(run, schema)


def extended(windows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The runs that repeated windows make up, each (start, stop), apart from each other and in order."""
    runs: list[tuple[int, int]] = []
    for start, stop in sorted(windows):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(stop, runs[-1][1]))
        else:
            runs.append((start, stop))
    return runs


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, runs) of documents (doc_id, text_key, text): the line runs to delete, in order."""
    windows = stored(_windows(docs), "line_windows")
    minima = windows.where("chosen").groupBy(F.col("least").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    windows = passes(windows, "least", key_filter(minima.where("n > 1"))).where("passes")
    windows = windows.select("print", F.struct("doc_id", "text_key", "start").alias("place"), "stop")
    first = windows.groupBy("print").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    later = windows.join(stored(first.select("print", "first"), "first_places"), "print").where("place > first")
    found = later.groupBy("place.doc_id", "place.text_key").agg(F.collect_set(F.struct("place.start", "stop")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [[{"start": a, "stop": b} for a, b in extended([(w["start"], w["stop"]) for w in row.as_py()])] for row in batch["runs"]]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(runs, kind)], ["doc_id", "text_key", "runs"])

    return found.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, runs {_RUNS}")


def drop_repeated_lines(docs: DataFrame, removed: str = "removed_lines") -> DataFrame:
    """The documents without line runs that an earlier document, or the same one, has already.

    Documents are ordered by doc_id. ``removed`` counts the deleted lines; a text that loses
    all of them becomes empty. Rows with equal doc_id and text are one document and keep the
    same lines. Null texts stay null, other columns stay.
    """
    docs = docs.drop(removed)
    text_key = F.xxhash64("text")
    runs = stored(repeated_lines(docs.select("doc_id", text_key.alias("text_key"), "text")), "repeated_runs")
    # only texts that lose lines are shuffled; a struct keeps the input's own column names apart
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), text_key.alias("text_key"))
    whole = passes(whole, "text_key", key_filter(runs.select(F.col("text_key").alias("key"))))
    met = whole.where("passes").join(
        runs, F.col("doc.doc_id").eqNullSafe(runs["doc_id"]) & (whole["text_key"] == runs["text_key"]), "left"
    )
    sides = met.select("doc", "runs").unionByName(whole.where("NOT passes").select("doc", F.lit(None).cast(_RUNS).alias("runs")))
    lines = F.split("doc.text", "\n")
    # what stays lies between the end of one run and the start of the next
    gaps = F.arrays_zip(
        F.concat(F.array(F.lit(0)), F.col("runs.stop")).alias("start"),
        F.concat(F.col("runs.start"), F.array(F.size(lines))).alias("stop"),
    )
    kept = F.flatten(F.transform(gaps, lambda gap: F.slice(lines, gap["start"] + 1, gap["stop"] - gap["start"])))
    text = F.when(F.col("runs").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    count = F.coalesce(F.aggregate("runs", F.lit(0), lambda n, run: n + run["stop"] - run["start"]), F.lit(0))
    columns = [text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns]
    return sides.select(*columns, count.alias(removed))
