"""Byte-level BPE encoding and decoding by a published rank file.

A batch of texts is split into pieces and each distinct piece is encoded once, all of them
together: an index from each possible merge to the places where it applies is worked off in
rank order, and a merge updates only the neighbours it touches. Pieces seen lately keep their
ids for the next batches of the same task.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: The split pattern that the rank files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct pieces a task remembers between batches; beyond them it starts afresh.
REMEMBERED_PIECES = 150_000

_NEVER = np.iinfo(np.int32).max


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file by id: one line for each, base64 of its bytes and its rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"the ranks in {path} have gaps")
    return [token for _, token in ranked]


class MergeTable:
    """Which neighbouring tokens merge into which token; a lower id merges first."""

    def __init__(self, tokens: list[bytes]):
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.of_byte = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int32)
        merges = {
            (self.ids[token[:k]] << 32) | self.ids[token[k:]]: i
            for i, token in enumerate(tokens)
            for k in range(1, len(token))
            if token[:k] in self.ids and token[k:] in self.ids
        }
        self._pairs = np.array(sorted(merges), dtype=np.int64)
        self._into = np.array([merges[pair] for pair in self._pairs.tolist()], dtype=np.int32)
        # the earliest merge that each token can take part in
        self._earliest = np.full(len(tokens), _NEVER, dtype=np.int32)
        for side in (self._pairs >> 32, self._pairs & 0xFFFFFFFF):
            np.minimum.at(self._earliest, side, self._into)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id each pair merges into, or _NEVER."""
        pairs = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._into[at], _NEVER)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces one after the other, and where each piece's ids begin and end."""
        whole = [self.ids.get(piece) for piece in pieces]
        data = np.frombuffer(b"".join(p for p, i in zip(pieces, whole, strict=True) if i is None), dtype=np.uint8)
        sizes = [1 if i is not None else len(p) for p, i in zip(pieces, whole, strict=True)]
        piece = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        known = np.array([i is not None for i in whole], dtype=bool)[piece]
        token = np.empty(len(piece), dtype=np.int32)
        token[known] = [i for i in whole if i is not None]
        token[~known] = self.of_byte[data]
        alive = self._replay(token, piece)
        return token[alive], np.concatenate([[0], np.cumsum(np.bincount(piece[alive], minlength=len(pieces)))])

    def _replay(self, token: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Apply every merge in place, lowest id first and leftmost first within a piece."""
        n = len(token)
        follower, leader = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        piece_of = np.append(piece, np.int32(-1))  # a last place that belongs to no piece
        alive = np.ones(n, dtype=bool)
        into = np.full(n + 1, _NEVER, dtype=np.int32)

        def look(at: np.ndarray) -> np.ndarray:
            behind = follower[at]
            inside = piece_of[behind] == piece_of[at]
            found = np.full(len(at), _NEVER, dtype=np.int32)
            found[inside] = self.merged(token[at[inside]], token[behind[inside]])
            into[at] = found
            return found

        waiting: dict[int, list[int]] = defaultdict(list)
        found = look(np.arange(n))
        order = np.argsort(found, kind="stable")
        starts = np.flatnonzero(np.diff(found[order], prepend=-1))
        for a, b in zip(starts, np.append(starts[1:], n), strict=True):
            if found[order[a]] != _NEVER:
                waiting[int(found[order[a]])] = order[a:b].tolist()
        ranks = sorted(waiting)
        while ranks:
            rank = heapq.heappop(ranks)
            at = np.unique(np.array(waiting.pop(rank, ()), dtype=np.int64))
            at = at[into[at] == rank]
            if not len(at):
                continue
            first = np.diff(piece_of[at], prepend=-1) != 0
            if self._earliest[rank] > rank:  # no earlier merge can arise: apply all that don't overlap
                index = np.arange(len(at))
                overlaps = np.append(False, follower[at[:-1]] == at[1:])
                at = at[(index - np.maximum.accumulate(np.where(overlaps, 0, index))) % 2 == 0]
            elif not first.all():  # the next in the same piece waits: this merge may bring an earlier one
                waiting[rank] = at[~first].tolist()
                heapq.heappush(ranks, rank)
                at = at[first]
            gone = follower[at]
            behind = follower[gone]
            alive[gone] = False
            into[gone] = _NEVER
            token[at] = rank
            follower[at] = behind
            inside = behind < n
            leader[behind[inside]] = at[inside]
            before = leader[at]
            touched = np.concatenate([at, before[before >= 0]])
            for place, next_rank in zip(touched.tolist(), look(touched).tolist(), strict=True):
                if next_rank != _NEVER:
                    if next_rank not in waiting:
                        heapq.heappush(ranks, next_rank)
                    waiting[next_rank].append(place)
        return alive


class Numbering(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes batches of texts, remembering pieces between them."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN):
        self._table = MergeTable(tokens)
        self._split = regex.compile(pattern).findall
        self._forget()

    def _forget(self) -> None:
        self._numbers = Numbering()
        self._ids, self._ends = np.empty(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text; a null text has none."""
        if len(self._numbers) > REMEMBERED_PIECES:
            self._forget()
        old = len(self._numbers)
        pieces = []
        for text in texts:
            split = self._split(text.as_py() or "")
            pieces.append(np.fromiter(map(self._numbers.__getitem__, split), dtype=np.int32, count=len(split)))
        new = [piece.encode() for piece in list(self._numbers)[old:]]
        if new:
            ids, ends = self._table.encode_pieces(new)
            self._ends = np.concatenate([self._ends, self._ends[-1] + ends[1:]])
            self._ids = np.concatenate([self._ids, ids])
        found = [self._gather(numbers) for numbers in pieces]
        offsets = np.concatenate([[0], np.cumsum([len(ids) for ids in found])]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([*found, np.empty(0, dtype=np.int32)]))

    def _gather(self, numbers: np.ndarray) -> np.ndarray:
        starts, sizes = self._ends[numbers], self._ends[numbers + 1] - self._ends[numbers]
        shift = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return self._ids[shift + np.arange(len(shift))]


def text_batches(batch: pa.RecordBatch, column: str, most: int = 6 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``most`` bytes in a column at most, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // most
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for a, b in zip(starts, np.append(starts[1:], len(sizes)), strict=True):
        yield batch.slice(a, b - a)


def encode(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Replace the text column by its token ids, an array of int.

    No special tokens are recognised. A null text gives an empty array, other columns stay
    as they are, and an existing column named like ``ids`` is replaced.
    """
    spark = docs.sparkSession
    tokens = spark.sparkContext.broadcast(read_ranks(rank_file))  # one vocabulary, whatever the corpus
    kept = docs.select(*[docs[c] for c in docs.columns if c not in (text, ids)], docs[text])
    schema = T.StructType([*kept.drop(text).schema, T.StructField(ids, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokens.value)
        for whole in batches:
            for batch in text_batches(whole, text):
                columns = [*batch.columns[:-1], encoder.encode(batch[text])]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return kept.mapInArrow(run, schema)


def decode(encoded: DataFrame, rank_file: str, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """Add the UTF-8 bytes that the token ids stand for; null ids give no bytes."""
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    kept = encoded.select(*[c for c in encoded.columns if c != data])
    schema = T.StructType([*kept.schema, T.StructField(data, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(tokens.value, type=pa.binary())
        for batch in batches:
            for start in range(0, max(1, len(batch)), 250):
                part = batch.slice(start, 250)
                lists = part[ids]
                spelled = pa.ListArray.from_arrays(
                    pc.subtract(lists.offsets, lists.offsets[0]), table.take(lists.flatten())
                )
                joined = pc.fill_null(pc.binary_join(spelled, b""), b"")
                yield pa.RecordBatch.from_arrays([*part.columns, joined], names=schema.names)

    return kept.mapInArrow(run, schema)
