"""Size-bounded sampling of labelled texts for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CLASSES = 500


def balanced_sample(examples: DataFrame, max_rows: int) -> DataFrame:
    """Sample distinct (`label`, `text`) rows, splitting `max_rows` equally across labels.

    Sampling is by text hash, so the result is independent of partitioning, duplicates count once,
    and the size exceeds `max_rows` by at most sampling noise. Rows with a null label, or with a
    null or empty text, are dropped.
    """
    valid_df = examples.select("label", "text").where(
        "label IS NOT NULL AND text != ''"
    )
    text_hash = F.xxhash64("text")
    label_counts = valid_df.groupBy("label").agg(F.approx_count_distinct(text_hash))
    label_counts = label_counts.limit(MAX_CLASSES + 1).collect()
    if len(label_counts) > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")
    if not label_counts:
        return valid_df
    fractions = F.map_from_arrays(
        F.lit([label for label, _ in label_counts]),
        F.lit([max_rows / len(label_counts) / count for _, count in label_counts]),
    )
    return valid_df.where(
        text_hash / 2.0**64 + 0.5 <= fractions[F.col("label")]
    ).distinct()
