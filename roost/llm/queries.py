"""Each operator applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roost.llm import byte_bpe, decontamination, line_dedup, ngram_join, packing, page_text, personal_data, quality_rules, sharding, toxicity
from roost.sources.raw import read_raw


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents over eight shards by doc_id, and over nine."""
    placed = sharding.shard_documents(read_raw(spark, source_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with cutoffs proved on labelled documents."""
    return quality_rules.judge_documents(
        read_raw(spark, source_dir, "documents"), read_raw(spark, source_dir, "labels")
    )


def encode_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids, and of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_raw(spark, source_dir, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled two thirds that are not held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = read_raw(spark, source_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_raw(spark, source_dir, "labels").where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
        F.col("toxicity_evidence").alias("evidence"),
    )


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and the spans known by shape and by wording."""
    found = personal_data.find_personal_data(read_raw(spark, source_dir, "documents"))
    base = F.col("base")
    counts = [
        F.size(personal_data.of_kind(base, kind)).cast("long").alias(f"n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.span_list(base), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
    )


def extract_page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    found = page_text.extract_text(read_raw(spark, source_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item's words that they cover."""
    docs = read_raw(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_raw(spark, source_dir, "benchmark"))
    return found.select("doc_id", F.inline("benchmark_leaks"))


def drop_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the line runs that appear earlier in the corpus."""
    docs = read_raw(spark, source_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def join_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near copies: word shingles with a Jaccard similarity of 0.75 or more."""
    return ngram_join.group_similar(read_raw(spark, source_dir, "documents"))


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's tokens in sequences of power-of-two lengths, with a checksum of the ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read_raw(spark, source_dir, "documents"), tokenizer, end_id=1).drop("token_ids")
