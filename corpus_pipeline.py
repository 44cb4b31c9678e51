"""Prepares a corpus for training: from raw documents to token ids, in five stages.

Each stage takes (spark, docs, sf_dir), works on all documents its predecessor kept and
returns them with the columns of the documents table; the last one returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roost.llm import byte_bpe, decontamination, line_dedup, ngram_join, toxicity
from roost.llm.shared import stored
from roost.sources.raw import read_raw

#: Documents from this toxicity on are rejected.
MOST_TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are like the labelled toxic ones."""
    model = toxicity.fit(docs, read_raw(spark, sf_dir, "labels"))
    return model.score(docs).where(F.col("toxicity") < MOST_TOXIC).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut line runs that earlier documents have, and drop documents that lose all their text."""
    cut = line_dedup.drop_repeated_lines(docs)
    left = cut.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies, and repeated rows once."""
    row = ["doc_id", "text_key"]
    others = ngram_join.group_similar(docs).where("component_id <> doc_id").select(*row).distinct()
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    return keyed.join(others, row, "left_anti").dropDuplicates(row).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    found = decontamination.find_leaks(docs, read_raw(spark, sf_dir, "benchmark"))
    return found.where(F.size("benchmark_leaks") == 0).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids and their number."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode(docs, ranks).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_similar),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents after all stages, each written and read again before the next."""
    docs = read_raw(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
