"""Encoding equals tiktoken's on the same ranks, and decoding brings the bytes back."""

from __future__ import annotations

import os
import random
import time

import pyarrow as pa
import pytest
import tiktoken

from roost.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def oracle():
    ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(RANKS))}
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts() -> list[str]:
    rng = random.Random(5)
    alphabet = "aaabbetion  \n\t'sß漢字é́😀  \x1c\x1f\x85\x000123½.,!?-_<|endoftext|>"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 80))) for _ in range(3000)]
    return [*texts, "", "a" * 3000, " " * 3000, "aab" * 900, "Hello world, it's fine.  \n\n ok"]


def test_ids_equal_tiktoken(oracle):
    texts = made_up_texts()
    encoder = byte_bpe.Encoder(byte_bpe.read_ranks(RANKS))
    for part in (texts[:1500], texts[1500:]):
        assert encoder.encode(pa.array(part)).to_pylist() == [oracle.encode_ordinary(t) for t in part]


def test_long_unbroken_text_takes_linear_time(oracle):
    encoder = byte_bpe.Encoder(byte_bpe.read_ranks(RANKS))
    texts = ["a" * 1_000_000, "".join(random.Random(6).choices("abcdehilnorst", k=300_000)), "7" * 300_000]
    started = time.process_time()
    found = encoder.encode(pa.array(texts))
    assert time.process_time() - started < 60
    assert [oracle.decode(ids) for ids in found.to_pylist()] == texts


def test_round_trip_keeps_other_columns(spark):
    rows = [(1, "Über 12 Ärzte", "x"), (1, "Über 12 Ärzte", "x"), (2, None, None), (None, "", "y"), (3, "a\x00b " * 5000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string").repartition(3)
    encoded = byte_bpe.encode(docs, RANKS)
    assert encoded.columns == ["doc_id", "token_ids"]
    decoded = byte_bpe.decode(encoded, RANKS)
    key = lambda row: (row[0] or 0, row[1])
    got = sorted(((r.doc_id, bytes(r.decoded).decode()) for r in decoded.collect()), key=key)
    assert got == sorted(((a, b or "") for a, b, _ in rows), key=key)
    assert byte_bpe.decode(byte_bpe.encode(docs.where("doc_id > 9"), RANKS), RANKS).count() == 0
