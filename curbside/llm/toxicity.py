"""Toxicity scores from subword-bag embeddings and a linear softmax.

A text is the bag of the hashed character n-grams of its words. Each n-gram has
a small vector; their mean goes through a linear layer and a softmax over the
two classes. Vectors and layer are trained together, in numpy, on a bounded
sample of labelled documents. A misspelt word shares most of its n-grams
with the word it comes from, so it scores alike without having been seen.

Once trained, the layer is linear in the mean, so each n-gram's vector folds into
one number. Tasks get that table (fixed size) and score whole texts in one scan.

Defined results: a null, empty or letterless text has no n-gram and gets the
score of the prior alone; without labelled rows of both classes the score is the
share of toxic labels, or 0 with none at all; repeated rows get equal scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import ngrams
from curbside.llm import textbytes as tb
from curbside.llm.columns import free_name
from curbside.llm.samples import labelled_sample

SIZES = (4, 5, 6)
BITS = 18


@dataclass(frozen=True)
class Training:
    """Sample bounds and fitting parameters."""

    rows_per_class: int = 1200
    max_chars: int = 20_000
    min_documents: int = 8  # rarer n-grams stay at zero: they say more about a document than a class
    dimensions: int = 3
    steps: int = 60
    rate: float = 25.0
    seed: int = 7


@dataclass(frozen=True)
class ToxicityModel:
    """Log odds of the toxic class: ``bias`` plus the mean of ``weights`` over a text's n-grams."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = []
        for data, offsets in tb.pieces(texts):
            text, offsets = ngrams.letter_runs(data, offsets)
            total = np.zeros(len(offsets) - 1)
            count = np.zeros(len(offsets) - 1)
            for size in SIZES:
                bucket, there = ngrams.hashed(text, offsets, size, BITS)
                ends = np.minimum(offsets, len(bucket))
                total += tb.row_sums(np.where(there, self.weights[bucket], np.float32(0)), ends)
                count += tb.row_sums(there, ends)
            out.append(self.bias + total / np.maximum(count, 1))
        odds = np.concatenate(out) if out else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, buckets and shares of the distinct n-grams of each text."""
    rows, buckets, shares = [], [], []
    row = 0
    for data, offsets in tb.pieces(pa.array(texts, pa.string())):
        text, offsets = ngrams.letter_runs(data, offsets)
        parts = [ngrams.hashed(text, offsets, size, BITS) for size in SIZES]
        for a, b in zip(offsets, offsets[1:]):
            found, n = np.unique(np.concatenate([h[a:b][there[a:b]] for h, there in parts]), return_counts=True)
            rows.append(np.full(len(found), row, np.int32))
            buckets.append(found.astype(np.int32))
            shares.append((n / max(1, n.sum())).astype(np.float32))
            row += 1
    return np.concatenate(rows), np.concatenate(buckets), np.concatenate(shares)


def fit(texts: list[str], toxic: np.ndarray, prior: float, how: Training = Training()) -> ToxicityModel:
    """Train n-gram vectors and the softmax layer together by gradient descent with momentum."""
    rows, buckets, shares = _bags(texts)
    documents = np.bincount(buckets, minlength=1 << BITS)
    kept = np.flatnonzero(documents >= how.min_documents)
    known = documents[buckets] >= how.min_documents
    rows, grams, shares = rows[known], np.searchsorted(kept, buckets[known]).astype(np.int32), shares[known]
    log_prior = np.log(prior / (1 - prior))
    if not len(rows):
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(log_prior))
    by_gram = np.argsort(grams, kind="stable")
    rows_of_gram, shares_of_gram = rows[by_gram], shares[by_gram]
    gram_starts = np.searchsorted(grams[by_gram], np.arange(len(kept)))
    full_rows, row_starts = np.unique(rows, return_index=True)

    rng = np.random.default_rng(how.seed)
    vectors = rng.normal(0, 1e-3, (how.dimensions, len(kept))).astype(np.float32)
    layer = rng.normal(0, 1, (how.dimensions, 2)).astype(np.float32)
    bias, speed = np.zeros(2), np.zeros_like(vectors)
    target = np.stack([1 - toxic, toxic], axis=1)
    for _ in range(how.steps):
        mean = np.zeros((len(texts), how.dimensions), np.float32)
        for d in range(how.dimensions):
            mean[full_rows, d] = np.add.reduceat(vectors[d][grams] * shares, row_starts)
        logits = mean @ layer + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = ((odds / odds.sum(axis=1, keepdims=True) - target) / len(texts)).astype(np.float32)
        back = error @ layer.T
        slope = np.stack([np.add.reduceat(back[rows_of_gram, d] * shares_of_gram, gram_starts)
                          for d in range(how.dimensions)])
        speed = 0.9 * speed + slope / (np.sqrt((slope ** 2).sum()) + 1e-12)
        layer = layer - 0.1 * (mean.T @ error)
        vectors = vectors - how.rate * speed
        bias = bias - 0.5 * error.sum(axis=0)
    weights = np.zeros(1 << BITS, np.float32)
    weights[kept] = (layer[:, 1] - layer[:, 0]) @ vectors
    sampled = toxic.mean()  # the sample is balanced; the corpus is not
    shift = log_prior - np.log(sampled / (1 - sampled))
    return ToxicityModel(weights, float(bias[1] - bias[0] + shift))


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", how: Training = Training()) -> ToxicityModel:
    """Fit on a sample of the documents that ``labels`` marks 0 or 1."""
    counts = {r[0]: r[1] for r in labels.where(F.col(label_col).isin(0, 1)).groupBy(label_col).count().collect()}
    if len(counts) < 2:
        prior = min(max(float(next(iter(counts), 0)), 1e-6), 1 - 1e-6)
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log(prior / (1 - prior))))
    prior = counts[1] / (counts[0] + counts[1])
    rows = labelled_sample(documents, labels, id_col, text_col, label_col, [0, 1], how.rows_per_class, how.max_chars)
    toxic = np.array([float(r[1]) for r in rows])
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log(prior / (1 - prior))))
    return fit([r[0] for r in rows], toxic, prior, how)


def with_score(documents: DataFrame, model: ToxicityModel, into: str, text_col: str = "text") -> DataFrame:
    """The documents with their toxicity score, 0 to 1, in column ``into``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts), pa.float64())

    return documents.withColumn(into, score.asNondeterministic()(F.col(text_col)))


def drop_toxic(documents: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``."""
    score = free_name(documents, "score")
    return with_score(documents, model, score, text_col).where(F.col(score) < threshold).drop(score)


def held_out(id_col: str = "doc_id"):
    """The fifth of the documents whose labels are kept for evaluation."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that has not seen the held-out labels."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train(documents, training_labels(spark, tables_dir))
    return with_score(documents, model, "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
