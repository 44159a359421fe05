"""Queries that apply the corpus operators to the `documents` table of an input directory.

Queries that train on the corpus hold out one fold, flagged as `held_out`, so that performance on
unseen documents can be evaluated directly from the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm import language_id, toxicity
from rowsmith.llm.exact_dedup import ExactDeduplicator
from rowsmith.llm.licenses import scan_licenses
from rowsmith.llm.lm_scoring import score_texts
from rowsmith.llm.locators import AppendOnlyParquetTable
from rowsmith.llm.packing import pack_along_curve
from rowsmith.llm.piece_sampling import encode_sampled
from rowsmith.llm.repetition import measure_repetition
from rowsmith.llm.simhash import group_near_duplicates
from rowsmith.llm.tables import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    in_fold,
    read_documents,
    read_labels,
    vocabulary_path,
)
from rowsmith.llm.token_counts import count_tokens
from rowsmith.sources.store import Store


def toxicity_scores(
    spark: SparkSession,
    sf_dir: str,
    prior: float | None = None,
    max_training_rows: int = toxicity.MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score each document's toxicity with a model trained on positive and unlabelled examples."""
    docs = read_documents(spark, sf_dir)
    held_out = in_fold(0, 5)
    labels = read_labels(spark, sf_dir).where(~held_out)
    model = toxicity.train_from_labels(
        docs.where(~held_out), labels, prior, max_training_rows
    )
    return _with_held_out_flag(toxicity.score_toxicity(docs, model), held_out)


def repetition_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's n-gram and line repetition, and flag whether it passes the rules."""
    return measure_repetition(read_documents(spark, sf_dir))


def language_model_scores(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute document log probabilities under a self-attention model and a word-count baseline."""
    docs = read_documents(spark, sf_dir)
    held_out = in_fold(1, 5)
    scores = score_texts(
        docs, vocabulary_path(PIECE_MODEL, tokenizer_dir), is_training=~held_out
    )
    return _with_held_out_flag(scores, held_out)


def packed_pieces(
    spark: SparkSession,
    sf_dir: str,
    sequence_length: int = 2048,
    end_id: int = 1,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack similar documents into training sequences and return the position of each piece."""
    tokenizer_path = vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    pieces = pack_along_curve(
        read_documents(spark, sf_dir), tokenizer_path, end_id, sequence_length
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def near_duplicate_groups(
    spark: SparkSession, sf_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(
        read_documents(spark, sf_dir), shingle_words, max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def sampled_pieces(
    spark: SparkSession,
    sf_dir: str,
    alpha: float = 0.5,
    seed: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Sample a reproducible SentencePiece encoding of each document, with a round-trip check."""
    model_path = vocabulary_path(PIECE_MODEL, tokenizer_dir)
    return encode_sampled(read_documents(spark, sf_dir), model_path, alpha, seed)


def token_counts(
    spark: SparkSession,
    sf_dir: str,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag whether it exceeds the context limit."""
    model_path = vocabulary_path(PIECE_MODEL, tokenizer_dir)
    counts = count_tokens(read_documents(spark, sf_dir), model_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def exact_duplicate_groups(
    spark: SparkSession, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Return each document's exact-duplicate group. With a store, reruns ingest only new files."""
    table = AppendOnlyParquetTable.holding(read_documents(spark, sf_dir))
    return (
        ExactDeduplicator(table, Store(spark, store))
        .ingest()
        .verdicts()
        .drop("file", "row")
    )


def license_matches(
    spark: SparkSession, sf_dir: str, min_coverage: float = 0.8
) -> DataFrame:
    """Find license texts and notices in each document, with their positions and coverage."""
    return scan_licenses(read_documents(spark, sf_dir), min_coverage=min_coverage)


def document_languages(
    spark: SparkSession,
    sf_dir: str,
    max_training_rows: int = language_id.MAX_TRAINING_ROWS,
) -> DataFrame:
    """Classify each document's language hierarchically: by family, then within that family."""
    docs = read_documents(spark, sf_dir)
    held_out = in_fold(2, 4)
    train_df = docs.where(~held_out)
    model = language_id.train_language_identifier(
        train_df, max_training_rows=max_training_rows
    )
    return _with_held_out_flag(language_id.identify_languages(docs, model), held_out)


def _with_held_out_flag(result: DataFrame, held_out: Column) -> DataFrame:
    return result.select("doc_id", held_out.alias("held_out"), *result.columns[1:])
