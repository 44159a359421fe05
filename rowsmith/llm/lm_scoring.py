"""Score texts with a self-attention language model trained on the corpus and a unigram baseline.

Texts are tokenised into subword ids once. Training runs for a single epoch, split into a few
phases. In each phase, every task trains a copy of the same model on its own partition, and Spark
averages the updates. All training tokens are used, with no sampling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import pairwise
from math import log, log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.arrays import RaggedArray
from rowsmith.llm.attention import AttentionModel, ModelConfig
from rowsmith.llm.batches import (
    WORD_CHUNK_BYTES,
    Columns,
    split_batches,
    column,
    map_partition_batches,
    apply_text_udf,
)
from rowsmith.llm.subwords import WordEncoder, token_id_dtype
from rowsmith.llm.vocabularies import BroadcastVocabulary
from rowsmith.llm.word_counts import MAX_COMMON_WORDS, WordCounts, count_words
from rowsmith.llm.words import WordBatch, lower_ascii, lookup_vocabulary_indices
from rowsmith.sources.scratch import snapshot_with_count

# Cumulative fraction of documents processed after each phase. Early phases are short because
# models that diverge too far from a random initialisation cannot be averaged.
TRAINING_PHASES = (1 / 256, 1 / 32, 1 / 4, 1)

# Additive smoothing constant for the unigram baseline.
SMOOTHING = 0.5


def score_texts(
    docs: DataFrame,
    model_path: str,
    is_training: Column | None = None,
    config: ModelConfig = ModelConfig(),
    max_common_words: int = MAX_COMMON_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on the rows where `is_training` is true (all by default), then score every row.

    A text's tokens are its words, split on ASCII whitespace with A-Z lowercased, followed by one
    end-of-sequence (EOS) token. The output has the id column and:

    - `n_tokens`, `n_known` (tokens seen in training) and `train_tokens` (N, the same in all rows).
    - `base_score`: the sum of log10((c + 0.5) / (N + 0.5 * (V + 1))) over the tokens, where c is
      a token's training count and V is the number of distinct training tokens.
    - `score`: the model's log10 probability of the words' SentencePiece ids and the EOS id.

    A null or empty text has only the EOS token. Rows with null or duplicate ids are counted and
    scored individually. With no training rows, the subword distribution is uniform. Other columns
    are ignored, and empty input returns no rows. `max_common_words` affects only the query plan.
    `score` varies slightly with input partitioning, which determines the training order.
    """
    training_flag = F.lit(True) if is_training is None else is_training.eqNullSafe(True)
    df = docs.select(column(id_column), column(text_column), training_flag)
    df = df.toDF("id", "text", "training")
    counts = count_words(df.where("training"), max_common_words)
    encoder = BroadcastVocabulary.load(model_path, WordEncoder)
    encoded, training_count = snapshot_with_count(
        _encode_documents(df, encoder, counts), F.col("training")
    )
    model = train_model(
        encoded.where("training"), encoder.get().size, encoder.get().end_id, config
    )
    scored = encoded.join(log10_probabilities(model, encoded), "row")
    return _with_baseline(
        scored, _rare_word_gains(encoded, counts), counts, training_count
    ).select(
        F.col("id").alias(id_column),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def train_model(
    encoded: DataFrame,
    vocabulary_size: int,
    start_id: int,
    config: ModelConfig = ModelConfig(),
) -> AttentionModel:
    """Train for one epoch on the binary `ids` column, packed as the vocabulary's `token_id_dtype`.

    Data collected to the driver is bounded by the model size: one count per token id and, in each
    phase, at most one update per row of the weight table.
    """
    sequences = encoded.select("ids")
    partial_counts = map_partition_batches(
        sequences, partial(_count_ids, vocabulary_size), "id int, count bigint"
    )
    counts = np.zeros(vocabulary_size)
    for token_id, count in partial_counts.groupBy("id").sum("count").collect():
        counts[token_id] = count
    model = AttentionModel.untrained(config, counts, start_id)
    hash_fraction = F.pmod(F.xxhash64("ids"), F.lit(1 << 30)) / (1 << 30)
    for start, end in pairwise((0, *TRAINING_PHASES)):
        model = _train_phase(
            model,
            sequences.where(F.floor((hash_fraction - start) / (end - start)) == 0),
        )
    return model


def log10_probabilities(model: AttentionModel, encoded: DataFrame) -> DataFrame:
    """Return each `row` key and the log10 probability (`score`) of its `ids`, of any length."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in split_batches(batches, "ids"):
            sequences = RaggedArray.from_binary(
                chunk["ids"], token_id_dtype(len(model.token_classes))
            )
            yield {"row": chunk["row"], "score": model.log_chances(sequences) / log(10)}

    return map_partition_batches(
        encoded.select("row", "ids"), score_partition, "row bigint, score double"
    )


def _train_phase(model: AttentionModel, sequences: DataFrame) -> AttentionModel:
    """Train a model copy per partition and apply the mean update, weighted by token count."""
    vocabulary_size = len(model.token_classes)
    width = model.shape.width

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_model, token_count = model.trained_on(
            _iter_token_ids(vocabulary_size, batches)
        )
        deltas = local_model.table - model.table
        rows = np.flatnonzero(deltas.any(axis=1))
        row_deltas = RaggedArray(
            deltas[rows].ravel(), np.arange(len(rows) + 1) * width
        ).to_lists()
        yield {
            "row": rows,
            "tokens": np.full(len(rows), token_count),
            "change": row_deltas,
        }

    updates = map_partition_batches(
        sequences, train_partition, "row int, tokens double, change array<float>"
    )
    weighted_sums = [
        F.sum(F.col("change")[index] * F.col("tokens")) for index in range(width)
    ]
    means = F.array(*(total / F.sum("tokens") for total in weighted_sums)).alias(
        "change"
    )
    mean_updates = updates.groupBy("row").agg(means).toArrow()
    weights = model.table.copy()
    mean_deltas = RaggedArray.from_lists(mean_updates["change"].combine_chunks()).values
    weights[mean_updates["row"].to_numpy()] += mean_deltas.reshape(-1, width)
    return replace(model, table=weights)


def _iter_token_ids(
    vocabulary_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[RaggedArray]:
    for chunk in split_batches(batches, "ids"):
        yield RaggedArray.from_binary(chunk["ids"], token_id_dtype(vocabulary_size))


def _count_ids(
    vocabulary_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros(vocabulary_size, np.int64)
    for sequences in _iter_token_ids(vocabulary_size, batches):
        counts += np.bincount(sequences.values, minlength=vocabulary_size)
    yield {"id": np.flatnonzero(counts), "count": counts[counts > 0]}


def _encode_documents(
    docs: DataFrame, encoder: BroadcastVocabulary[WordEncoder], counts: WordCounts
) -> DataFrame:
    """Add a unique `row` key and replace each text with its token ids and baseline features.

    A word's gain is its log10 probability minus that of an unseen word.
    """
    common = docs.sparkSession.sparkContext.broadcast(counts.common)
    schema = "ids binary, words bigint, common_gain double, other_words array<binary>"
    encode = partial(_encode_texts, encoder, common)
    fields = apply_text_udf(encode, schema, F.col("text"), chunk_bytes=WORD_CHUNK_BYTES)
    return docs.select("id", "training", fields.alias("fields")).select(
        "id",
        "training",
        "fields.*",
        (F.col("fields.words") - F.size("fields.other_words")).alias("common_words"),
        F.monotonically_increasing_id().alias("row"),
    )


def _encode_texts(
    encoder: BroadcastVocabulary[WordEncoder], common: Broadcast, texts: pa.Array
) -> Columns:
    words = WordBatch.of(lower_ascii(texts))
    indices = lookup_vocabulary_indices(common.value["word"], words.different)
    counts = np.append(common.value["count"].to_numpy(), 0)[indices]
    gains = np.log10(1 + counts / SMOOTHING)[words.codes.values]
    return {
        "ids": encoder.get().encode(words).to_binary(),
        "words": words.codes.lengths,
        "common_gain": words.codes.sums(gains),
        "other_words": words.listed(words.codes.where(gains == 0)),
    }


def _rare_word_gains(encoded: DataFrame, counts: WordCounts) -> DataFrame:
    """Return the count and total gain of known rare words per row, omitting rows with none."""
    matched = encoded.select("row", F.explode("other_words").alias("word")).join(
        counts.rare, "word"
    )
    gain = F.sum(F.log10(1 + F.col("count") / SMOOTHING))
    return matched.groupBy("row").agg(
        F.count("*").alias("rare_words"), gain.alias("rare_gain")
    )


def _with_baseline(
    scored: DataFrame, gains: DataFrame, counts: WordCounts, eos_count: int
) -> DataFrame:
    """Add the unigram baseline columns, given `eos_count` EOS tokens in the training data."""
    total_tokens = counts.total + eos_count
    distinct_tokens = counts.different + bool(eos_count)
    unseen_log_prob = log10(
        SMOOTHING / (total_tokens + SMOOTHING * (distinct_tokens + 1))
    )
    token_count = F.col("words") + 1
    gain = (
        F.col("common_gain")
        + F.zeroifnull("rare_gain")
        + log10(1 + eos_count / SMOOTHING)
    )
    return scored.join(gains, "row", "left").withColumns(
        {
            "n_tokens": token_count,
            "n_known": F.col("common_words")
            + F.zeroifnull("rare_words")
            + int(eos_count > 0),
            "train_tokens": F.lit(total_tokens).cast("bigint"),
            "base_score": token_count * unseen_log_prob + gain,
        }
    )
