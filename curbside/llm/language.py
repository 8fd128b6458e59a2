"""Language identification of texts that may mix several languages.

Each language is a table of character n-gram probabilities, learnt from a
bounded sample of labelled documents. A text is cut into short segments, each
written in one unknown language. Expectation-maximisation estimates the
proportions of the languages that make the text most likely. The set of
languages is chosen by penalised likelihood: a further language must raise the
log likelihood by more than ``PENALTY`` times the logarithm of the number of segments.
The prediction is the language with the largest proportion, and the score is
that proportion.

Defined results: a null text or one without a letter is ``und`` with score 0;
so is every text if there are no labelled rows; a tie goes to the language
that comes first in order of name.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import ngrams
from curbside.llm import textbytes as tb
from curbside.llm.samples import labelled_sample

SIZES = (3, 4)
BITS = 16
SEGMENT_BYTES = 48
ROUNDS = 12
PENALTY = 3.0
UNDETERMINED = "und"
PREDICTION = "struct<lang:string,score:double,languages:array<struct<lang:string,share:double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed n-grams, one column per language and one table per n-gram size."""

    languages: list[str]
    tables: dict[int, np.ndarray]

    def predict(self, texts: pa.Array) -> list[dict]:
        return [row for data, offsets in tb.pieces(texts, tb.PIECE_BYTES // 2) for row in self._piece(data, offsets)]

    def _piece(self, data: np.ndarray, offsets: np.ndarray) -> list[dict]:
        text, offsets = ngrams.letter_runs(data, offsets)
        sizes = np.maximum(1, -(-np.diff(offsets) // SEGMENT_BYTES))  # segments of each text
        first = np.concatenate([[0], np.cumsum(sizes)])
        row = np.repeat(np.arange(len(sizes)), sizes)
        starts = offsets[row] + SEGMENT_BYTES * (np.arange(len(row)) - first[row])
        likelihood = np.zeros((len(row), len(self.languages)))
        for size, table in self.tables.items():
            bucket, there = ngrams.hashed(text, offsets, size, BITS)
            bounds = np.minimum(np.append(starts, len(text)), len(bucket))
            for k in range(len(self.languages)):
                likelihood[:, k] += tb.row_sums(np.where(there, table[k][bucket], np.float32(0)), bounds)
        return self._mixtures(likelihood, row, first)

    def _mixtures(self, likelihood: np.ndarray, row: np.ndarray, first: np.ndarray) -> list[dict]:
        n, k = len(first) - 1, len(self.languages)
        top = likelihood.max(axis=1, keepdims=True)
        odds = np.exp(likelihood - top)

        def maximise(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            share = allowed / allowed.sum(axis=1, keepdims=True)
            for _ in range(ROUNDS):
                part = odds * share[row]
                part /= part.sum(axis=1, keepdims=True) + 1e-300
                share = np.add.reduceat(part, first[:-1]) + 1e-9 * allowed
                share /= share.sum(axis=1, keepdims=True)
            total = np.log((odds * share[row]).sum(axis=1) + 1e-300)
            return share, np.add.reduceat(total, first[:-1])

        full, _ = maximise(np.ones((n, k)))
        rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
        penalty = PENALTY * np.log(np.diff(first) + 1)
        best, best_value, better = full, np.full(n, -np.inf), np.ones(n, dtype=bool)
        for m in range(1, k + 1):
            if not better.any():
                break
            share, value = maximise((rank < m).astype(float))
            value = value - m * penalty
            better &= value > best_value  # a text is done once a further language doesn't pay
            best = np.where(better[:, None], share, best)
            best_value = np.where(better, value, best_value)
        order = np.argsort(-best, axis=1, kind="stable")
        return [{"lang": self.languages[o[0]], "score": min(1.0, float(s[o[0]])),
                 "languages": [{"lang": self.languages[j], "share": float(s[j])} for j in o if s[j] > 1e-6]}
                for o, s in zip(order, best)]


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Smoothed n-gram frequencies of each language."""
    names = sorted(set(languages))
    tables = {size: np.full((len(names), 1 << BITS), 0.1) for size in SIZES}
    for k, name in enumerate(names):
        own = pa.array([t for t, lang in zip(texts, languages) if lang == name], pa.string())
        for data, offsets in tb.pieces(own):
            text, offsets = ngrams.letter_runs(data, offsets)
            for size in SIZES:
                bucket, there = ngrams.hashed(text, offsets, size, BITS)
                tables[size][k] += np.bincount(bucket[there], minlength=1 << BITS)
    return LanguageModel(names, {size: np.log(t / t.sum(axis=1, keepdims=True)).astype(np.float32)
                                 for size, t in tables.items()})


def train(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          rows_per_language: int = 1000, max_chars: int = 20_000) -> LanguageModel | None:
    """Learn from at most ``rows_per_language`` labelled documents of each language; None without any."""
    labels = documents.select(F.col(id_col), F.col(lang_col)).where(F.col(lang_col).isNotNull())
    names = [r[0] for r in labels.select(lang_col).distinct().collect()]
    if not names:
        return None
    rows = labelled_sample(documents, labels, id_col, text_col, lang_col, sorted(names), rows_per_language, max_chars)
    return fit([r[0] for r in rows], [r[1] for r in rows]) if rows else None


def with_language(documents: DataFrame, model: LanguageModel | None, into: str, text_col: str = "text") -> DataFrame:
    """The documents with a struct column ``into``: lang, score and all chosen languages with their shares."""
    unknown = F.lit(None).cast(PREDICTION)
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"),
                       unknown["languages"].alias("languages"))
    if model is None:
        return documents.withColumn(into, nothing)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()),
                      ("languages", pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))])

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.predict(texts), kind)

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return documents.withColumn(into, F.when(lettered, predict(F.col(text_col))).otherwise(nothing))


def held_out(id_col: str = "doc_id"):
    """The quarter of the documents whose language labels are kept for evaluation."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document with a model that has not seen the held-out labels."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(documents.where(~held_out()))
    return with_language(documents.select("doc_id", "text"), model, "found").select(
        "doc_id", held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score", "found.languages")
