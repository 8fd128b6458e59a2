"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    classes: list, rows_per_class: int, max_chars: int) -> list[tuple[str, object]]:
    """(text, label) of at most ``rows_per_class`` documents of each class.

    ``labels`` holds the ids and labels to learn from. The rows with the smallest
    hashed ids are taken, so the same tables give the same sample. Texts over
    ``max_chars`` characters are left out, which bounds what the driver gets.
    """
    picked = [labels.where(F.col(label_col) == c).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(rows_per_class) for c in classes]
    few = reduce(DataFrame.union, picked)
    rows = (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .where(F.length("text") <= max_chars).join(F.broadcast(few), "id")
            .select("id", "text", "label").collect())
    return [(r["text"], r["label"]) for r in sorted(rows, key=lambda r: (str(r["id"]), r["text"], str(r["label"])))]
