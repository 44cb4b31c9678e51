"""Each operator against a brute-force version or a worked case, with odd rows. All texts are made up."""

from __future__ import annotations

import itertools
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from roost.llm import (
    decontamination,
    line_dedup,
    ngram_join,
    page_text,
    personal_data,
    quality_rules,
    sharding,
    toxicity,
)
from roost.llm.page_layouts import MARK, labelled_pages

SCHEMA = "doc_id long, text string, lang string, key string, n long"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Single texts, near copies with some words changed, exact copies and odd rows."""
    rng, rows = random.Random(3), []
    for _ in range(40):
        base = words(rng, rng.randint(1, 150))
        rows.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 4])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = "zzzz"
            rows.append(" ".join(copy).upper())
    return [*enumerate(rows, 10), (1, None), (2, ""), (3, " \n "), (4, "one"), (5, "One"), (10, rows[0]), (None, rows[3])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "x", 7) for i, t in texts], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents_equal_brute_force(docs, nothing, texts):
    def shingles(text: str | None) -> set[tuple[str, ...]]:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets = [shingles(text) for _, text in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {
        g: min((i for (i, _), h in zip(texts, group, strict=True) if h == g and i is not None), default=None) for g in group
    }
    expected = sorted((i or 0, len(s), smallest[g] or 0) for (i, _), s, g in zip(texts, sets, group, strict=True))
    got = ngram_join.group_similar(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in got) == expected
    assert ngram_join.group_similar(nothing).count() == 0


def test_bitmaps_never_hide_an_overlap():
    rng = np.random.default_rng(1)
    for _ in range(200):
        pool = rng.integers(0, 1 << 63, 300).astype(np.uint64)
        a, b = (np.unique(rng.choice(pool, rng.integers(1, 300))) for _ in range(2))
        most = ngram_join.most_shared(ngram_join.bitmap(a), len(a), ngram_join.bitmap(b), len(b))
        assert most >= len(np.intersect1d(a, b))


def test_leaks_are_found_in_any_order(spark, nothing):
    rng = random.Random(4)
    item, other = words(rng, 40), words(rng, 40)
    rows = [
        (1, " ".join([*words(rng, 50), *item[20:], *words(rng, 9), *item[:20], *words(rng, 30)])),
        (2, " ".join([*words(rng, 50), *item[:15]])),
        (3, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None), (9, "a b")], "item_id long, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert {r["doc_id"]: [tuple(x) for x in r["benchmark_leaks"]] for r in found} == {1: [(7, 1.0)], 2: [], 3: []}
    assert decontamination.find_leaks(nothing, items).count() == 0


def test_common_phrases_and_scattered_parts_are_no_leaks(spark):
    rng = random.Random(15)
    question, item = "What is the capital of Australia?", words(rng, 30)
    parts = [word for i in range(0, 30, 6) for word in [*item[i : i + 6], *words(rng, 100)]]
    texts = ["so what is the capital of France then", f"Quiz: {question} Canberra", " ".join(parts), " ".join([*parts, *item[:20]])]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, question), (2, " ".join(item))], "item_id long, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert {r["doc_id"]: [x["item_id"] for x in r["benchmark_leaks"]] for r in found} == {0: [], 1: [1], 2: [], 3: [2]}


def test_repeated_lines_stay_once(spark, nothing):
    rng = random.Random(7)
    run = [" ".join(words(rng, 12)) for _ in range(3)]
    own = [" ".join(words(rng, 12)) for _ in range(6)]
    rows = [(1, [own[0], *run, own[1]]), (2, [*run, own[2]]), (3, [own[3], run[0], own[4]]), (4, ["ok", "ok"]), (5, run)]
    docs = spark.createDataFrame([*((i, "\n".join(t)) for i, t in rows), (6, None)], "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got[2] == (own[2], 3) and got[5] == ("", 3) and got[6] == (None, 0)
    assert all(got[i] == ("\n".join(dict(rows)[i]), 0) for i in (1, 3, 4))
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_runs_of_common_short_lines_are_found(spark):
    rng = random.Random(10)
    common = ["Read more", "Share this", "Next page"]
    run = [f"{line} {' '.join(words(rng, 8))}" if i % 2 else line for i, line in enumerate(common * 3)]
    alone = [*enumerate(f"{line}\n{' '.join(words(rng, 19))}" for line in run for _ in range(12))]
    docs = spark.createDataFrame([*alone, (900, "\n".join([*run, "end"])), (901, "\n".join(["start", *run]))], "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got[901] == ("start", len(run)) and all(got[i] == (text, 0) for i, text in alone)
    assert got[900] == ("\n".join([*run, "end"]), 0)


def test_last_short_line_of_a_run_goes_with_it(spark):
    rng = random.Random(11)
    run = [" ".join(words(rng, n)) for n in (10, 10, 5)]
    rows = [(1, run[:2]), (2, run), (3, [*run, "end"])]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in rows], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: "\n".join(run[:2]), 2: run[2], 3: "end"}


def test_runs_with_blank_lines_between_are_found(spark):
    rng, rows = random.Random(12), []
    for i in range(0, 40, 2):
        run = "\n\n".join(" ".join(words(rng, 12)) for _ in range(2))
        rows += [(i, f"{i}\n{run}\nend"), (i + 1, f"{i + 1}\n{run}\nlast")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {i: f"{i}\nlast" if i % 2 else text for i, text in rows}
    assert line_dedup.stretches([0, 12, 0, 0, 12, 0]) == [(1, 5)]


def test_line_runs_equal_brute_force(spark):
    rng = random.Random(13)
    known = ["", *(" ".join(words(rng, n)) for n in (1, 3, 8, 8, 11, 15, 22))]
    texts = {i: [rng.choice(known) for _ in range(rng.randint(1, 12))] for i in range(60)}
    first: dict[tuple[str, ...], tuple[int, int]] = {}
    expected = {}
    for i, lines in texts.items():
        repeated = set()
        for start, stop in itertools.combinations(range(len(lines) + 1), 2):
            run = tuple(lines[start:stop])
            if run[0] and run[-1] and len(" ".join(run).split()) >= line_dedup.LEAST_WORDS and first.setdefault(run, (i, start)) < (i, start):
                repeated.update(range(start, stop))
        expected[i] = ("\n".join(line for at, line in enumerate(lines) if at not in repeated), len(repeated), i)
    rows = [(i, "\n".join(lines), i) for i, lines in texts.items()]
    # a repeated row, and columns named like the ones used on the way
    docs = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, text_key int").withColumn("runs", F.lit("x"))
    got = line_dedup.drop_repeated_lines(docs).collect()
    assert len(got) == 61 and all((r["text"], r["removed_lines"], r["text_key"]) == expected[r["doc_id"]] for r in got)
    assert {r["runs"] for r in got} == {"x"}


def test_shards_take_rows_only_into_the_new_one(spark, docs, nothing):
    rows = sharding.shard_documents(docs).collect()
    assert all(r["grown_shard"] in (r["shard"], 8) for r in rows)
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(nothing).count() == 0


def test_quality_counts_and_verdict(spark, nothing):
    rng = random.Random(8)
    rows = [(i, " ".join(words(rng, 80)), "en") for i in range(900)]
    junk = [(i, " ".join(w + "***" for w in words(rng, 80)), "en") for i in range(900, 950)]
    odd = [(1000, None, None), (1001, "a b c a b c\nx\nx\n\n", "en")]
    docs = spark.createDataFrame([*rows, *junk, *odd], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(900)] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality_rules.judge_documents(docs, labels).collect()}
    assert all(got[i]["kept"] for i in range(900)) and not any(got[i]["kept"] for i in range(900, 950))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert [got[1001][c] for c in counts] == [8, 8, 0, 1, 6, True]
    assert [got[1000][c] for c in counts] == [0, 0, 0, 0, 0, True]
    assert quality_rules.judge_documents(nothing, labels).count() == 0


def test_toxicity_on_held_out_texts(spark, nothing):
    rng = random.Random(9)
    rows = []
    for i in range(400):
        text = words(rng, 60)
        if i % 4 == 0:
            text[rng.randrange(60)] = rng.choice(["nasty", "vile"])
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    got = {r["doc_id"]: r["toxicity"] for r in model.score(docs).collect()}
    assert np.mean([(got[i] >= 0.5) == (i % 4 == 0) for i in range(200, 400)]) > 0.95 and got[900] < 0.5
    assert toxicity.fit(nothing, labels).score(docs).first()["toxicity"] == 0.5


def test_personal_data(spark, nothing):
    base = "Mail a.b@c.example or 4111 1111 1111 1111, call +1 (555) 010-9999 from 10.0.0.300 or 10.0.0.3."
    keys = [f'secret = "{random.Random(i).getrandbits(160):040x}a1"' for i in range(8)]
    docs = spark.createDataFrame([(1, base), (2, 'my secret = "abc-12345"'), (3, None), *[(9, f"my {k}") for k in keys]], "doc_id long, text string")
    found = personal_data.find_personal_data(docs).collect()
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["stop"]) for s in r["spans"]] for r in found}
    assert [(k, base[a:b]) for k, a, b in spans[1]] == [
        ("email", "a.b@c.example"), ("ip", "10.0.0.3"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    assert spans[2] == [("secret", 13, 22)] and spans[3] == []
    assert personal_data.find_personal_data(nothing).count() == 0


def test_shapes_equal_plain_patterns_in_linear_time():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
    rng = random.Random(14)
    for _ in range(20_000):
        text = "".join(rng.choices("ab_@@@...12 -", k=rng.randint(1, 30)))
        found = personal_data.shaped_spans(text)
        assert [span[1:] for span in found if span[0] == "email"] == [m.span() for m in email.finditer(text)]
        valid = [m.span() for m in ip.finditer(text) if all(int(part) <= 255 for part in m[0].split("."))]
        assert [span[1:] for span in found if span[0] == "ip"] == valid
    started = time.process_time()
    for part in ("a", "1", "1.", "a@", "+1", "0"):
        personal_data.shaped_spans(part * 500_000 + " @ +1")
    assert personal_data.shaped_spans("0" * 5000 + "1.2.3.4") == [("ip", 0, 5007)]
    assert time.process_time() - started < 30


def test_page_text_on_held_out_layouts(spark):
    model = page_text.ArticleField.train(labelled_pages(400))
    right = total = 0
    for html in labelled_pages(100, seed=99):
        blocks = page_text.page_blocks(html)
        labels = [MARK in block.text for block in blocks]
        for block in blocks:
            block.text = block.text.replace(MARK, "") or " "
        right += sum(a == b for a, b in zip(labels, model.decode([page_text.describe(b) for b in blocks]), strict=True))
        total += len(labels)
    assert right / total > 0.95
    html = "<nav><a>Menu</a></nav><article><h1>A &amp; B</h1><p>One\n two.<p>Three.</article><footer>&copy; x</footer>"
    pages = spark.createDataFrame([(1, html, "old"), (2, None, None), (3, "", None)], "page_id long, html string, text string")
    got = {r["page_id"]: r["text"] for r in page_text.extract_text(pages, model).collect()}
    assert got == {1: "A & B One two. Three.", 2: "", 3: ""}


def test_page_text_without_telling_names(spark, nothing):
    said = ["The council opened the new bridge on Monday morning.", "It took two years, as the mayor explained, and cost more than planned."]
    article = "".join(f"<p>{text}</p>" for text in said)
    menu = "<nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav>"
    pages = [
        f"<header>Site</header>{menu}<div>{article}</div><footer>Imprint</footer>",
        f"<header>Site</header>{menu}{article}<footer>Imprint</footer>",
        f'<header>Site</header>{menu}<div id="bodyContent">{article}</div><footer>&copy; Us</footer>',
        f"<header><h1>The Daily Site</h1></header>{menu}<article>{article}</article><footer>Imprint</footer>",
        f'<div id=header><h1>The Daily Site</h1></div><table><tr><td>{"<br><br>".join(said)}</table><div id=footer>Imprint</div>',
    ]
    rows = [(i, f"<html><head><title>T</title></head><body>{page}</body></html>") for i, page in enumerate(pages)]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == dict.fromkeys(range(len(pages)), " ".join(said))
    assert page_text.extract_text(nothing.withColumnRenamed("text", "html")).count() == 0


def test_long_pages_take_linear_time():
    for part in ("<div>x", "<b>x", "<i>x</i> ", "</p>x"):
        started = time.process_time()
        blocks = page_text.page_blocks(part * (1_000_000 // len(part)))
        assert sum(block.text.count("x") for block in blocks) == 1_000_000 // len(part)
        assert time.process_time() - started < 30


def test_a_head_ends_without_its_end_tag():
    head = "<html><head><meta charset=utf-8><title>T</title><noscript><img src=x>n</noscript><style>p {}</style>"
    for rest in ("<body><p>One", "<p>One", "<div>One</div>", "\nOne", "</head><body>One"):
        assert [block.text for block in page_text.page_blocks(head + rest)] == ["One"]
