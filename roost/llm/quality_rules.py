"""Quality rules whose cutoffs come with a bound on how many good documents they reject.

Each rule measures one kind of junk and rejects documents above a cutoff. A cutoff is used
only if labelled documents prove, by an exact binomial test, that it rejects at most a given
share of the good documents of its stratum. Cutoffs are tested from the loosest to the
tightest and testing stops at the first failure, which keeps the ladder free of charge; the
error level is divided by the number of rules and strata.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roost.llm.shared import stored

#: Loosest first. Every measure is a share or a count per word, so one ladder serves all.
CUTOFFS = (5.0, 3.0, 2.0, 1.5, 1.0, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02)

MEASURES = ("symbols", "exclamations", "dup_lines", "repeats", "capitals")

_SPACE = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Risk:
    """At most ``false_rejection`` of a stratum's good documents go, with probability 1 - ``error``."""

    false_rejection: float = 0.05
    error: float = 0.05


def _sorted_windows(grams: Column) -> Column:
    """Three-word windows by hash and place, null if the text repeats none.

    Most texts repeat no window; only the others pay for sorting their windows.
    """
    placed = F.sort_array(F.transform(grams, lambda gram, at: F.struct(gram.alias("gram"), at.alias("at"))))
    return F.when(F.size(grams) > F.size(F.array_distinct(grams)), placed)


def _covered(windows: Column) -> Column:
    """Words under the repeated windows among all windows in the order of their hashes."""
    same = lambda x, other: other.isNotNull() & (x["gram"] == other["gram"])
    twice = F.filter(windows, lambda x, i: same(x, F.get(windows, i - 1)) | same(x, F.get(windows, i + 1)))
    return F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["at"])),
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda acc, at: F.struct(at.alias("last"), (acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n")),
        lambda acc: acc["n"],
    )


def measure_documents(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns and each whole text's counts; a null text has no words."""
    text = F.col("_text")
    grams = F.when(
        F.col("n_words") >= 3,
        F.transform(
            F.slice("_hashes", 1, F.size("_hashes") - 2),
            lambda word, at: F.xxhash64(word, F.get("_hashes", at + 1), F.get("_hashes", at + 2)),
        ),
    )
    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.select(*keep, F.coalesce(F.col("text"), F.lit("")).alias("_text"))
        .withColumn("_words", F.array_remove(F.split(text, _SPACE), ""))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
        .withColumn("_lines", worded)
        .withColumn("_grams", grams)
        .withColumn("_windows", _sorted_windows(F.col("_grams")))
        .select(
            *keep,
            "n_words",
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(_covered(F.col("_windows")), F.lit(0)).cast("long").alias("n_repeat_words"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        )
    )


def _measures() -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "symbols": share("n_symbols", "n_words"),
        "exclamations": share("n_exclamations", "n_words"),
        "dup_lines": share("n_dup_lines", "n_lines"),
        "repeats": share("n_repeat_words", "n_words"),
        "capitals": share("n_capitals", "word_chars"),
    }


def _log_binomial_tail(k: Column, n: Column, p: float) -> Column:
    """log P(X <= k) for X binomial(n, p), term by term."""
    first = n * F.log1p(F.lit(-p))
    ratio = F.log(F.lit(p / (1 - p)))
    step = lambda acc, i: F.struct(
        (acc["term"] + F.log((n - i + 1) / i) + ratio).alias("term"), acc["sum"].alias("sum")
    )
    add = lambda acc: F.struct(
        acc["term"].alias("term"),
        (F.greatest(acc["term"], acc["sum"]) + F.log1p(F.exp(-F.abs(acc["term"] - acc["sum"])))).alias("sum"),
    )
    return F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>")),
        F.struct(first.alias("term"), first.alias("sum")),
        lambda acc, i: add(step(acc, i)),
        lambda acc: acc["sum"],
    )


def select_cutoffs(good: DataFrame, stratum: str, risk: Risk = Risk()) -> DataFrame:
    """Per stratum and measure, the tightest cutoff that the good documents allow.

    ``good`` holds counts of documents labelled good. A stratum with too few of them to
    prove anything gets no row, so its documents are judged by the fixed rules alone.
    """
    level = risk.false_rejection / len(MEASURES)
    above = [
        F.struct(
            F.lit(name).alias("measure"),
            F.lit(i).alias("step"),
            F.lit(cutoff).alias("cutoff"),
            F.count(F.when(value > cutoff, 1)).alias("k"),
        )
        for name, value in _measures().items()
        for i, cutoff in enumerate(CUTOFFS)
    ]
    counts = good.groupBy(stratum).agg(F.count(F.lit(1)).alias("n"), F.array(*above).alias("tests"))
    strata = good.select(stratum).distinct().count()
    tests = counts.select(stratum, "n", F.inline("tests"))
    proved = (F.col("k") < F.col("n") * level) & (
        F.when(F.col("k") < F.col("n") * level, _log_binomial_tail(F.col("k"), F.col("n"), level))
        <= F.log(F.lit(risk.error / len(MEASURES) / max(1, strata)))
    )
    so_far = Window.partitionBy(stratum, "measure").orderBy("step")
    return (
        tests.withColumn("proved", F.min(F.coalesce(proved, F.lit(False))).over(so_far))
        .where("proved")
        .groupBy(stratum)
        .pivot("measure", list(MEASURES))
        .agg(F.min("cutoff"))
    )


def judge_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: Risk = Risk()) -> DataFrame:
    """Counts of every document, base_failed and kept.

    base_failed: under 50 words, or more than half of the words lie in repeated three-word
    windows. Others are kept unless a proved cutoff of their stratum rejects them. A document
    labelled more than once is good only if every label says so; labels without a quality
    or a document are ignored. Null strata form one stratum. Repeated rows are judged alike.
    """
    counts = stored(measure_documents(docs, ("doc_id", stratum)), "quality_counts")
    counts = counts.withColumn(stratum, F.coalesce(F.col(stratum).cast("string"), F.lit("")))
    good = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("_q")).where("_q = 1")
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = counts.withColumn("base_failed", base_failed)
    known = counts.where("NOT base_failed").join(good.select("doc_id"), "doc_id", "left_semi")
    cutoffs = stored(select_cutoffs(known, stratum, risk), "quality_cutoffs")
    rejected = F.lit(False)
    for name, value in _measures().items():
        rejected = rejected | F.coalesce(value > F.col(f"_{name}"), F.lit(False))
    named = cutoffs.select(stratum, *[F.col(m).alias(f"_{m}") for m in MEASURES])
    return counts.join(named, stratum, "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~rejected).alias("kept"),
    )
