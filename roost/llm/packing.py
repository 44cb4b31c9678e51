"""Packing of documents into training sequences that never cross documents.

Every document's ids are cut into pieces whose lengths are powers of two: as many of the
longest as fit, then the binary digits of the rest, longest first. Each piece is a sequence
of its own, so nothing attends across documents and nothing is padded. A batch takes
sequences of one length.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from roost.llm.byte_bpe import Numbering, text_batches

#: Words of one task whose ids are kept for its later texts; a memory bound, not a limit of the result.
REMEMBERED_WORDS = 800_000

#: Texts encoded together.
BLOCK_BYTES = 1 << 20

#: str.split also parts words at these, which are not white space to tokenizers.
_SEPARATORS = "\x1c\x1d\x1e\x1f"

#: A word that texts hardly have, put between words that are encoded together.
_MARK = " \x01 "

PIECES = "start long, length long, doc_tokens long, token_ids array<int>, ids_crc32 long"


def _words(text: str) -> list[str]:
    if any(c in text for c in _SEPARATORS):
        return re.findall(r"(?:\S|[\x1c-\x1f])+", text)
    return text.split()


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, each distinct word once."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        mark = self._encode([_MARK])[0]
        self._mark = mark[0] if len(mark) == 1 else -1
        self._forget()

    def _forget(self) -> None:
        self._numbers = Numbering()
        self._ids, self._ends = np.empty(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, as ``Tokenizer.encode`` gives them, and their number in each."""
        if len(self._numbers) > REMEMBERED_WORDS:
            self._forget()
        split = [_words(text or "") for text in texts]
        old = len(self._numbers)
        word = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(split)), dtype=np.int64)
        self._learn(list(islice(reversed(self._numbers), len(self._numbers) - old))[::-1])
        starts, sizes = self._ends[word], self._ends[word + 1] - self._ends[word]
        ends = np.append(0, np.cumsum(sizes))
        ids = self._ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.append(0, np.cumsum([len(words) for words in split]))])

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=np.int32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember new words, encoded many in one text, as each text costs more than a word."""
        ids, sizes = [self._ids], [np.empty(0, dtype=np.int64)]
        groups = [words[at : at + 100] for at in range(0, len(words), 100)]
        for at in range(0, len(groups), 40):
            some = groups[at : at + 40]
            for group, found in zip(some, self._encode([_MARK.join([*group, ""]) for group in some]), strict=True):
                marks = np.flatnonzero(found == self._mark)
                if len(marks) == len(group):
                    ids.append(np.delete(found, marks))
                    sizes.append(np.diff(marks, prepend=-1) - 1)
                else:  # a word gives the mark's id itself
                    found = self._encode(group)
                    ids += found
                    sizes.append(np.array([len(one) for one in found]))
        self._ids = np.concatenate(ids)
        self._ends = np.append(self._ends, self._ends[-1] + np.cumsum(np.concatenate(sizes), dtype=np.int64))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that they share the words they know."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
    return WordEncoder(tokenizer_json)


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that add up to n, none above ``longest`` (itself one), in falling order."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, longest: int = 2048) -> DataFrame:
    """Cut the ids of every document, followed by ``end_id``, into sequences of 1, 2, 4 ... ``longest`` ids.

    Returns a row per piece: doc_id, start (the document's ids before it), length,
    doc_tokens, token_ids, ids_crc32 (of the ids as little-endian unsigned 32-bit numbers, to
    compare stored sequences), sequence_id and offset (always 0: a piece fills its sequence).
    Null and empty texts have just the end id; repeated doc_ids are packed each for itself;
    an empty table gives no rows; other columns are ignored. The tokenizer must drop white
    space, so that words are encoded alike wherever they stand.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    spark = docs.sparkSession
    (source,) = spark.read.text(tokenizer_file, wholetext=True).head()
    tokenizer_json = spark.sparkContext.broadcast(source)  # one vocabulary, whatever the corpus
    kept = docs.select("doc_id", "text")
    schema = T.StructType([kept.schema["doc_id"], *T._parse_datatype_string(PIECES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json.value)
        for whole in batches:
            for batch in text_batches(whole, "text", BLOCK_BYTES):
                ids, sizes = encoder.encode(batch["text"].to_pylist())
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
                cut = [piece_lengths(n, longest) for n in sizes.tolist()]
                lengths = np.array([n for pieces in cut for n in pieces], dtype=np.int64)
                row = np.repeat(np.arange(len(cut)), [len(pieces) for pieces in cut])
                ends = np.append(0, np.cumsum(lengths))
                data = ids.astype("<u4")
                starts = ends[:-1] - (np.cumsum(sizes) - sizes)[row]
                columns = [
                    batch["doc_id"].take(pa.array(row)),
                    pa.array(starts),
                    pa.array(lengths),
                    pa.array(sizes[row]),
                    pa.ListArray.from_arrays(ends.astype(np.int32), ids),
                    pa.array([crc32(data[a:b]) for a, b in pairwise(ends.tolist())], type=pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return kept.mapInArrow(run, schema).select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )

