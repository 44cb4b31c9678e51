"""Periodic runs against a brute-force search. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from roost.llm import word_runs


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by comparing words q apart for every q."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - at + q
            if length >= max(6, 4 * q):
                found.setdefault((at, length), q)  # the smallest period comes first
            at = max(end, at) + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_text(rng: random.Random) -> str:
    """Random words from a small vocabulary with repeated phrases, some inside others."""
    words: list[str] = []
    for _ in range(rng.randint(0, 6)):
        words += rng.choices("abcd", k=rng.randint(0, 12))
        phrase = rng.choices("abc", k=rng.randint(1, 9))
        if rng.random() < 0.3:
            phrase = phrase * 5 + ["x"]
        words += (phrase * 8)[: rng.randint(0, 8 * len(phrase))]
    return rng.choice([" ", "\n", " \t "]).join(words)


def test_runs_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [made_up_text(rng) for _ in range(600)]
    texts += [None, "", " \n", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "no\xa0space " * 7, "z " * 3000]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id int, text string, runs int, n string")
    found = word_runs.find_repetitions(docs.repartition(3))
    rows = found.select("*", word_runs.strongest(F.col("runs")).alias("best"), word_runs.run_list(F.col("runs")).alias("lines"))
    rows = {row["doc_id"]: row for row in rows.collect()}
    assert len(rows) == len(texts)
    some = 0
    for i, text in enumerate(texts):
        words = word_runs._WORDS(text or "")
        expected = brute_runs(words) if len(words) < 3000 else [(0, 3000, 1)]
        row = rows[i]
        assert row["n_words"] == len(words)
        assert [tuple(run) for run in row["runs"]] == expected, text
        assert row["lines"] == "".join(f"{a},{n},{q}\n" for a, n, q in expected)
        dropped = {j for a, n, q in expected for j in range(a + q, a + n)}
        assert row["collapsed"] == " ".join(word for j, word in enumerate(words) if j not in dropped)
        best = max(expected, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=None)
        assert (tuple(row["best"]) if row["best"] else None) == best
        some += len(expected)
    assert some > 500


def test_an_empty_table_has_no_rows(spark):
    assert word_runs.find_repetitions(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_wavelet_tree_equals_sorting():
    rng = np.random.default_rng(2)
    values = rng.permutation(500)
    tree = word_runs.WaveletTree(values)
    lo = rng.integers(0, 499, 300)
    hi = lo + 1 + rng.integers(0, 500 - lo)
    limit = rng.integers(0, 500, 300)
    rank = rng.integers(0, hi - lo)
    assert tree.count_below(lo, hi, limit).tolist() == [(values[a:b] < x).sum() for a, b, x in zip(lo, hi, limit, strict=True)]
    assert tree.pick(lo, hi, rank).tolist() == [sorted(values[a:b])[r] for a, b, r in zip(lo, hi, rank, strict=True)]
