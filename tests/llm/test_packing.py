"""Packing against the tokenizer itself. All texts are made up."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from roost.llm import packing

END = 1
TEXTS = [
    None,
    "",
    " \n\t ",
    "One short line.",
    "One short line.",
    "İstanbul ΣΑΣ Σ ﬁ Å it's IT'S we'll 123 4५६ x² ",
    "<|endoftext|> is ordinary text, and so is a<|startoftext|>b",
    "thin space, no-break\xa0space, e!\x1c?f, next\x85line, zero​width, e ́x",
    "word " * 5000,
    "x" * 40_000,
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_join_to_the_ids_of_each_document(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    rows = [(i, text, "x", 3) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string, token_ids int").repartition(3)
    found = packing.pack(docs, tokenizer_file, END, longest=256).collect()

    pieces = defaultdict(list)
    for row in found:
        pieces[row["doc_id"]].append(row)
        assert row["length"] == len(row["token_ids"]) and row["offset"] == 0
        assert row["length"] <= 256 and row["length"] & (row["length"] - 1) == 0
        assert row["ids_crc32"] == zlib.crc32(np.array(row["token_ids"], dtype="<u4").tobytes())
    assert len({row["sequence_id"] for row in found}) == len(found)
    for doc_id, text in enumerate(TEXTS):
        ids = []
        for row in sorted(pieces[doc_id], key=lambda row: row["start"]):
            assert row["start"] == len(ids)
            ids += row["token_ids"]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        assert {row["doc_tokens"] for row in pieces[doc_id]} == {len(ids)}


def test_words_are_encoded_alike_after_the_memory_was_cleared(tokenizer_file, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 3)
    with open(tokenizer_file, encoding="utf-8") as source:
        encoder = packing.WordEncoder(source.read())
    first = encoder.encode(["a few more words than that", None, "a few"])
    again = encoder.encode(["a few more words than that", None, "a few"])
    assert [part.tolist() for part in first] == [part.tolist() for part in again]


def test_an_empty_table_gives_no_sequences_and_lengths_must_be_powers_of_two(spark, tokenizer_file):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(none, tokenizer_file, END).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        packing.pack(none, tokenizer_file, END, longest=1000)


def test_new_words_are_encoded_many_in_one_text(tokenizer_file, monkeypatch):
    with open(tokenizer_file) as file:
        encoder = packing.WordEncoder(file.read())
    asked, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: asked.append(len(texts)) or encode(texts))
    plain = [" ".join(f"wörd{i}, it's{i}" for i in range(500)), "e \u0301x \u0301 last"]
    control = ["a \x01 b\x01 \x01\x01 c"]  # made-up text with the character that parts words
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for texts in (plain, control, plain + control):
        ids, sizes = encoder.encode(texts)
        expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        assert sizes.tolist() == [len(one) for one in expected]
        assert ids.tolist() == [i for one in expected for i in one]
        if texts is plain:
            assert sum(asked) < 50
