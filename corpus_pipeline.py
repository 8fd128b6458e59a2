"""Clean a corpus for training and encode it: five stages, each over all that the one before kept.

Each stage is a function of (spark, docs, tables_dir) that returns a DataFrame with the columns
of ``documents``; the last returns the encoded corpus. ``run`` writes each stage's result as Parquet
and reads it again, so a failure repeats one stage and no stage computes an earlier one twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import contamination, repeats, sentence_pieces, simhash, toxicity
from curbside.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove the documents that a classifier trained on the labelled ones rejects."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, toxicity.training_labels(spark, tables_dir)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take passages out of the texts that an earlier document already holds."""
    cut = repeats.drop_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cut


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove the documents of which a twentieth or more comes from a benchmark."""
    return contamination.remove_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The corpus as token ids, with the text they decode to."""
    model = sentence_pieces.model_file()
    encoded = sentence_pieces.encode(docs, model).withColumnRenamed("id", "doc_id")
    return sentence_pieces.with_decoded(encoded, model)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
