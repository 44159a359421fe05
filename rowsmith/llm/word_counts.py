"""Exact word counts for a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.batches import (
    WORD_CHUNK_BYTES,
    Columns,
    split_batches,
    map_partition_batches,
)
from rowsmith.llm.words import WordBatch, lower_ascii
from rowsmith.sources.scratch import snapshot

MAX_COMMON_WORDS = 300_000
MAX_COMMON_WORD_BYTES = 40


@dataclass(frozen=True)
class WordCounts:
    """Common and rare word frequencies, plus the `total` and distinct (`different`) word counts.

    The `common` words are bounded in number and length, so tasks can look them up locally. This
    keeps most occurrences, and all hot keys, out of the join with the `rare` table.
    """

    common: pa.Table
    rare: DataFrame
    total: int
    different: int


def count_words(
    docs: DataFrame, max_common_words: int = MAX_COMMON_WORDS
) -> WordCounts:
    """Count the words in the `text` column, split on ASCII whitespace and ASCII-lowercased."""
    texts = docs.select(F.col("text").cast("binary")).dropna()
    partial_counts = map_partition_batches(
        texts, _count_partition_words, "word binary, count bigint"
    )
    counts = snapshot(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    # Eight buckets per power of two gives at most about 500 buckets. Long words go in the lowest.
    is_short = F.length("word") <= MAX_COMMON_WORD_BYTES
    bucket = F.when(is_short, F.floor(8 * F.log2("count"))).otherwise(-1)
    histogram = sorted(
        counts.groupBy(bucket).agg(F.count("*"), F.sum("count")).collect(), reverse=True
    )
    sizes = [size for _, size, _ in histogram]
    overflow_buckets = (
        row[0]
        for row, size in zip(histogram, accumulate(sizes))
        if size > max_common_words
    )
    is_common = bucket > next(overflow_buckets, -1)
    return WordCounts(
        common=counts.where(is_common).toArrow(),
        rare=counts.where(~is_common),
        total=sum(occurrences for _, _, occurrences in histogram),
        different=sum(sizes),
    )


def _count_partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in split_batches(batches, "text", 2 * WORD_CHUNK_BYTES):
        words = WordBatch.of(lower_ascii(chunk["text"]))
        yield {"word": words.different, "count": np.bincount(words.codes.values)}
