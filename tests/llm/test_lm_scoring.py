"""The attention model is a valid, trainable causal language model, and the baseline matches its reference SQL."""

from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowsmith.llm.arrays import RaggedArray, lengths_to_offsets
from rowsmith.llm.attention import AttentionModel, ForwardPass, ModelConfig
from rowsmith.llm.lm_scoring import score_texts
from rowsmith.llm.queries import language_model_scores
from rowsmith.llm.tables import PIECE_MODEL, in_fold, read_documents, vocabulary_path
from tests.helpers import assert_same_result
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    make_documents,
    generate_text,
    run_corpus_sql,
    write_documents,
)

MODEL = vocabulary_path(PIECE_MODEL)


def make_ragged_ids(rows):
    return RaggedArray(
        np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
    )


@pytest.fixture
def model():
    """A tiny model with random weights in double precision."""
    config = ModelConfig(width=4, window=3, stride=2, classes=3)
    untrained = AttentionModel.untrained(config, np.array([9, 5, 1, 0]), start_id=0)
    return replace(
        untrained, table=np.random.default_rng(1).normal(0, 0.7, untrained.table.shape)
    )


def test_every_token_is_a_target_exactly_once(model):
    texts = make_ragged_ids([np.arange(size) % 4 for size in (1, 2, 3, 8)])
    windows, text_indices = model.windows(texts)
    assert windows.targets[windows.real].tolist() == texts.values.tolist()
    assert np.bincount(text_indices, windows.real.sum(axis=1)).tolist() == [1, 2, 3, 8]


def test_probabilities_of_fixed_length_sequences_sum_to_one(model):
    texts = make_ragged_ids(list(product(range(4), repeat=5)))
    assert np.exp(model.log_chances(texts)).sum() == pytest.approx(1)


def test_scores_are_finite_with_large_weights(model):
    scaled_model = replace(model, table=(100 * model.table).astype(np.float32))
    scores = scaled_model.log_chances(
        make_ragged_ids(list(product(range(4), repeat=3)))
    )
    assert np.isfinite(scores).all() and np.exp(scores).sum() == pytest.approx(
        1, rel=1e-4
    )


def test_backpropagation_matches_finite_differences(model):
    def loss(table):
        return -ForwardPass(
            replace(model, table=table), windows
        ).log_chances().sum() / np.log(2)

    windows, _ = model.windows(make_ragged_ids([[1, 2, 3, 1, 0], [3, 3]]))
    row_indices, gradients = ForwardPass(model, windows).gradient()
    steps = np.eye(model.table.size).reshape(-1, *model.table.shape) * 1e-6
    numerical_gradients = [
        (loss(model.table + step) - loss(model.table - step)) / 2e-6 for step in steps
    ]
    assert sorted(row_indices) == list(range(len(model.table)))
    assert gradients == pytest.approx(
        np.reshape(numerical_gradients, model.table.shape)[row_indices], abs=1e-5
    )


def test_attention_learns_to_copy_earlier_token():
    # Predicting the fourth token in each group of five requires context beyond the previous token.
    random_tokens = np.random.default_rng(0).integers(4, 12, (3_000, 40))
    texts = [
        np.ravel([[token, 1, 2, token, 3] for token in row]) for row in random_tokens
    ]
    untrained = AttentionModel.untrained(
        ModelConfig(), np.bincount(np.concatenate(texts)), start_id=0
    )
    trained, _ = untrained.trained_on([make_ragged_ids(texts[100:])] * 2)
    nats_per_group = -trained.log_chances(make_ragged_ids(texts[:100])).mean() / 40
    assert np.log(8) - 0.05 < nats_per_group < 1.7 * np.log(8)


def test_baseline_matches_sql_on_stored_corpus(spark, small_dir):
    result = language_model_scores(spark, small_dir).where("score < 0").drop("score")
    assert_same_result(result, run_corpus_sql(small_dir, "word_frequency_scores"))


def test_baseline_matches_sql_on_edge_cases_when_most_words_require_join(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(60, seed) for seed in range(20))]
    rows = [*enumerate(texts), (None, "one"), (3, "one")]
    corpus_dir = write_documents(tmp_path, rows)
    held_out = in_fold(1, 5)
    result = score_texts(
        read_documents(spark, corpus_dir), MODEL, ~held_out, max_common_words=5
    )
    expected = run_corpus_sql(corpus_dir, "word_frequency_scores").drop_columns(
        "held_out"
    )
    assert_same_result(result.drop("score"), expected)


def test_model_is_sensitive_to_word_order_but_baseline_is_not(spark):
    rng = Random(1)
    phrases = [
        "the cat sat down",
        "a dog ran off",
        "some birds fly south",
        "we like warm tea",
    ]
    texts = [" ".join(rng.choices(phrases, k=100)) for _ in range(301)]
    texts.append(" ".join(rng.sample(texts[-1].split(), 400)))
    scores = score_texts(
        make_documents(spark, texts), MODEL, is_training=F.col("doc_id") < 300
    )
    *_, fluent, shuffled = collect_sorted_by_doc_id(scores)
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < shuffled.base_score < 2 * fluent.score


def test_subword_distribution_is_uniform_without_training_rows(spark):
    rows = collect_sorted_by_doc_id(
        score_texts(make_documents(spark, [None, "the"]), MODEL, F.lit(None))
    )
    assert [row[:5] for row in rows] == [(0, 1, 0, 0, 0.0), (1, 2, 0, 0, 0.0)]
    assert [row.score for row in rows] == pytest.approx(-np.log10([32_000, 32_000**2]))
