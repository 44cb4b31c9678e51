"""Vectorized word and shingle hashing of Arrow text columns.

Words are runs of bytes other than space and \\t \\n \\v \\f \\r, compared with A-Z
lower-cased. A batch of texts is hashed in blocks of about a megabyte, so memory does
not grow with the batch; one longer text makes one longer block. Null texts count as
empty. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_MASK = (1 << 64) - 1
_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one for each salt."""
    x = values + np.uint64(salt * _STEP & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = _byte_codes()
SPACES = bytes([0x20, *range(0x09, 0x0E)])
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the usual block size."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 2 * BLOCK_BYTES:
            _POWERS[base] = known
    return known[:n]


@dataclass
class Block:
    """Some neighbouring texts of a batch: text i has the words first[i] to first[i + 1]."""

    start: int
    first: np.ndarray
    words: np.ndarray
    data: np.ndarray
    text_at: np.ndarray
    word_start: np.ndarray
    word_end: np.ndarray
    sums: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def beginnings(self, size: int) -> np.ndarray:
        """A hash of each word's first bytes, the whole word if it is shorter."""
        return _span_hashes(self.sums, self.word_start, np.minimum(self.word_end, self.word_start + size))


def _span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(sums))[starts])


def blocks(texts: pa.Array, between: bytes = SPACES) -> Iterator[Block]:
    """The texts' word hashes, a block of texts at a time; the bytes in ``between`` part words."""
    inside = np.ones(256, dtype=bool)
    inside[list(between)] = False
    values = texts.cast(pa.large_binary()).to_pylist()
    start, size = 0, 0
    for i, value in enumerate(values):
        size += len(value or b"") + 1
        if size >= BLOCK_BYTES or i == len(values) - 1:
            yield _block(start, [v or b"" for v in values[start : i + 1]], inside)
            start, size = i + 1, 0


def _block(start: int, texts: list[bytes], inside: np.ndarray) -> Block:
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    text_at = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    in_word = np.concatenate([[False], inside[data]])
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * _powers(_BASE, len(data)), out=sums[1:])
    words = _span_hashes(sums, starts, ends)
    return Block(start, np.searchsorted(starts, text_at), words, data, text_at, starts, ends, sums)


def shingles(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each run of width words, by its first word; of fewer words, one for all of them."""
    width = min(width, len(words))
    if not width:
        return words
    n = len(words) - width + 1
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total = (total ^ words[k : k + n]) * np.uint64(_BASE)
    return mix(total, width)


def shingle_sets(block: Block, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingles in ascending order of their hashes."""
    for a, b in zip(block.first[:-1], block.first[1:], strict=True):
        ordered = np.sort(shingles(block.words[a:b], width))
        yield ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered
