"""Toxicity by the nearest labelled examples.

Terms are words and their first letters, so inflected forms meet. Terms whose presence goes
with the label form the vocabulary, with document frequencies over the whole corpus. A text
is compared by exact TF-IDF cosine with the labelled examples through an inverted index that
keeps each term's largest weight per block of examples: blocks that cannot reach the nearest
ones found so far are skipped. The examples vote with the square of their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roost.llm import wordhash
from roost.llm.shared import stored

#: Bytes of a word's beginning that count as a term of their own.
BEGINNINGS = (4, 6)
#: Chi-square of a term and the label from which the term is used: chance alone gives one
#: of a hundred million terms as much.
LEAST_CHI_SQUARE = 33.0
MOST_TERMS = 4096
NEIGHBOURS = 15
BLOCK = 64


def _terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashes of each text's terms, with repeats."""
    for block in wordhash.blocks(texts, between=wordhash.PUNCTUATION):
        kinds = [block.words, *[wordhash.mix(block.beginnings(size), size) for size in BEGINNINGS]]
        for a, b in zip(block.first[:-1], block.first[1:], strict=True):
            yield np.concatenate([kind[a:b] for kind in kinds])


class Vocabulary:
    """The terms in use; gives texts as sparse counts."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms.astype(np.uint64))

    def count(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each text's term numbers in ascending order and how often they occur."""
        for found in _terms(texts):
            if not len(self.terms):
                yield np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
                continue
            at = np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)
            counts = np.bincount(at[self.terms[at] == found])
            yield np.flatnonzero(counts), counts[counts > 0]


class ExampleIndex:
    """Labelled examples as an inverted index with the largest weight of each term and block."""

    def __init__(self, examples: list[tuple[int, float, np.ndarray, np.ndarray]], n_terms: int):
        """Examples are (doc_id, label, term numbers, weights of length 1)."""
        full = sorted((e for e in examples if len(e[2])), key=lambda e: (e[2].tolist(), e[0]))
        bare = [e[1] for e in examples if not len(e[2])]
        self.ids = np.array([e[0] for e in full], dtype=np.int64)
        self.labels = np.array([e[1] for e in full])
        #: What to expect of a text without any term in use.
        self.rest = (sum(bare) + 0.5) / (len(bare) + 1)
        n_blocks = -(-len(full) // BLOCK)
        self.peaks = np.zeros((n_terms, n_blocks))
        self._blocks: list[tuple[np.ndarray, np.ndarray]] = []
        for b in range(n_blocks):
            rows = full[b * BLOCK : (b + 1) * BLOCK]
            terms = np.unique(np.concatenate([e[2] for e in rows]))
            dense = np.zeros((len(terms), len(rows)))
            for i, (_, _, own, weight) in enumerate(rows):
                dense[np.searchsorted(terms, own), i] = weight
            self.peaks[terms, b] = dense.max(axis=1)
            self._blocks.append((terms, dense))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the k nearest examples that share a term, nearest first."""
        bounds = weights @ self.peaks[terms]
        found, similar = np.empty(0, dtype=np.int64), np.empty(0)
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or (len(similar) >= k and bounds[b] <= similar[k - 1]):
                break
            own, dense = self._blocks[b]
            at = np.minimum(np.searchsorted(own, terms), len(own) - 1)
            here = own[at] == terms
            cosines = weights[here] @ dense[at[here]]
            close = np.flatnonzero(cosines > 0)
            found = np.concatenate([found, b * BLOCK + close])
            similar = np.concatenate([similar, cosines[close]])
            order = np.lexsort((found, -similar))[:k]
            found, similar = found[order], similar[order]
        return found, similar


@dataclass
class Model:
    """A fitted classifier: small enough to send to every task, whatever the corpus."""

    vocabulary: Vocabulary
    idf: np.ndarray
    index: ExampleIndex | None = None

    def weigh(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / max(1e-12, float(np.linalg.norm(weights)))

    def judge(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        """The score and the nearest examples' doc_ids."""
        if not len(terms):
            return self.index.rest, []
        found, similar = self.index.nearest(terms, self.weigh(terms, counts), NEIGHBOURS)
        votes = similar**2
        score = (votes @ self.index.labels[found] + 0.1 * self.index.rest) / (votes.sum() + 0.1)
        return float(min(1.0, max(0.0, score))), self.index.ids[found[:3]].tolist()

    def score(self, docs: DataFrame) -> DataFrame:
        """Add toxicity (0 to 1) and toxicity_evidence (doc_ids of the nearest examples).

        Only the text matters; a null or empty one has no terms. Columns of these names are replaced.
        """
        added = [
            T.StructField("toxicity", T.DoubleType()),
            T.StructField("toxicity_evidence", T.ArrayType(T.LongType())),
        ]
        kept = docs.drop(*[field.name for field in added])
        schema = T.StructType([*kept.schema, *added])
        model = docs.sparkSession.sparkContext.broadcast(self)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                judged = [model.value.judge(*counted) for counted in model.value.vocabulary.count(batch["text"])]
                columns = [
                    pa.array([score for score, _ in judged], type=pa.float64()),
                    pa.array([near for _, near in judged], type=pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=schema.names)

        return kept.mapInArrow(run, schema)


def _label_terms(examples: DataFrame) -> DataFrame:
    """For each term, how many examples of either label have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            sets = [np.unique(found) for found in _terms(batch["text"])]
            terms, place = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_inverse=True)
            label = np.repeat(toxic, [len(s) for s in sets])
            having = [np.bincount(place[label == y], minlength=len(terms)) for y in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), *map(pa.array, having)], ["term", "n0", "n1"])

    counted = examples.select("text", "toxic").mapInArrow(run, "term long, n0 long, n1 long")
    return counted.groupBy("term").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def _document_frequencies(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """How many of all documents have each term, and how many documents there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(vocabulary.terms), dtype=np.int64), 0
        for batch in batches:
            n += len(batch)
            for terms, _ in vocabulary.count(batch["text"]):
                total[terms] += 1
        yield pa.RecordBatch.from_arrays([pa.array([-1, *range(len(total))]), pa.array([n, *total])], ["at", "n"])

    rows = docs.select("text").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    counts = {row["at"]: row["n"] for row in rows}
    return np.array([counts.get(i, 0) for i in range(len(vocabulary.terms))], dtype=float), counts.get(-1, 0)


def fit(docs: DataFrame, labels: DataFrame, most_examples: int = 12_000) -> Model:
    """Learn from at most ``most_examples`` labelled documents, drawn by a hash of their doc_id.

    labels has doc_id and toxic (0 or 1). Labels without either are ignored, and a document
    labelled both ways counts as toxic. Document frequencies cover all of docs. Without any
    example every text scores 0.5.
    """
    drawn = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_examples)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    examples = stored(texts.dropDuplicates(["doc_id"]), "toxicity_examples")
    size = {row["toxic"]: row["count"] for row in examples.groupBy("toxic").count().collect()}
    n0, n1 = F.lit(float(size.get(0, 0))), F.lit(float(size.get(1, 0)))
    n = n0 + n1
    a, b = F.col("n1"), F.col("n0")
    chi = n * F.pow(a * n0 - b * n1, 2) / (n0 * n1 * (a + b) * (n - a - b + F.lit(1)))
    terms = np.empty(0, dtype=np.int64)
    if size.get(0) and size.get(1):
        chosen = _label_terms(examples).where(a + b >= 4).withColumn("chi", chi).where(F.col("chi") >= LEAST_CHI_SQUARE)
        terms = np.array([row["term"] for row in chosen.orderBy(F.desc("chi"), "term").limit(MOST_TERMS).collect()], np.int64)
    vocabulary = Vocabulary(terms.view(np.uint64))
    having, total = _document_frequencies(docs, vocabulary)
    model = Model(vocabulary, np.log((1 + total) / (1 + having)) + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = list(vocabulary.count(batch["text"]))
            lists = [pa.array([x[i] for x in counted], type=pa.list_(pa.int64())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], *lists], ["doc_id", "toxic", "terms", "counts"])

    schema = "doc_id long, toxic int, terms array<long>, counts array<long>"
    vectors = examples.select("doc_id", "toxic", "text").mapInArrow(run, schema).collect()  # most_examples rows at most
    arrays = [(r["doc_id"], r["toxic"], np.array(r["terms"], np.int64), np.array(r["counts"], np.int64)) for r in vectors]
    model.index = ExampleIndex([(i, y, t, model.weigh(t, c)) for i, y, t, c in arrays], len(terms))
    return model
