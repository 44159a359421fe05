"""Toxicity scoring with non-negative positive-unlabelled (PU) learning (Kiryo et al. 2017).

No negative labels are required. Unlabelled text is a mixture of both classes, so the negative-class
risk can be estimated as the risk on unlabelled texts minus the contribution of the positive (toxic)
class. Overfitting drives that estimate below zero, which is impossible for a true risk; when that
happens, training takes a gradient ascent step to correct it.

The classifier is linear in the terms of a text's distinct words. A word's terms are the word
itself and its stems, so learned weights generalise across inflections.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.arrays import RaggedArray, SparseVectors, sigmoid
from rowsmith.llm.batches import (
    Columns,
    select_id_and_fields,
    split_batches,
    column,
    map_partition_batches,
    apply_text_udf,
)
from rowsmith.llm.samples import balanced_sample
from rowsmith.llm.words import WordBatch, normalise_characters
from rowsmith.operators.slicing import cap_summary_tasks
from rowsmith.sources.scratch import temporary_snapshot

MAX_TRAINING_ROWS = 40_000
MAX_FEATURES = 20_000
DEFAULT_PRIOR = 0.1

# Stems are word prefixes of these lengths, in characters.
STEM_LENGTHS = range(4, 9)
# A term is selected as a feature if it is at least MIN_TERM_LIFT times as frequent in positive
# texts as in unlabelled ones, with a log-likelihood ratio of at least MIN_EVIDENCE.
MIN_TERM_LIFT = 2.0
MIN_EVIDENCE = 5.0
TRAINING_STEPS = 400
LEARNING_RATE = 0.1
# L1 penalty per unit of weight, measured in misclassified positive examples.
WEIGHT_PENALTY = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose log-odds are `bias` plus the weights of each distinct word's `terms`."""

    terms: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Score the full text from 0 to 1. Null or empty texts get the lowest possible score."""
        return apply_text_udf(self._score, "score double", text)["score"]

    def _score(self, texts: pa.Array) -> Columns:
        [weighted_sums] = _term_counts(self.terms, texts).project([self.weights]).T
        return {"score": sigmoid(self.bias + weighted_sums)}


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `score` and `predicted` (1 if the score is at least 0.5).

    Runs in a single scan with no shuffle. Returns one row per input row, including those with null
    or duplicate ids. Other columns are ignored, and empty input produces an empty result.
    """
    scored = select_id_and_fields(
        docs, id_column, F.struct(model.score(column(text_column)).alias("score"))
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train with all `docs` as unlabelled data and those with `toxic` = 1 in `labels` as positives.

    Negative labels are only used to estimate `prior` when it is omitted; if there are none, it
    defaults to `DEFAULT_PRIOR`. Null labels and ids are ignored. Conflicting labels resolve to 1.
    """
    doc_labels = labels.select(column(id_column).alias("id"), "toxic").dropna()
    doc_labels = doc_labels.groupBy("id").agg(
        F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    if prior is None:
        num_toxic, num_labelled = doc_labels.agg(
            F.count_if("toxic"), F.count("*")
        ).first()
        prior = (
            num_toxic / num_labelled if 0 < num_toxic < num_labelled else DEFAULT_PRIOR
        )
    positives = cap_summary_tasks(doc_labels.where("toxic")).orderBy(F.xxhash64("id"))
    positives = F.broadcast(positives.limit(max_training_rows // 2))
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    return train_toxicity(
        texts.join(positives, "id", "semi"), texts, prior, max_training_rows
    )


def train_toxicity(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_training_rows: int = MAX_TRAINING_ROWS,
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model on a sample of `max_training_rows` texts, half from each input.

    `prior` is the fraction of unlabelled texts that are toxic. Term counting and feature selection
    run in Spark, so only per-text feature counts are collected to the driver. If either input has
    no text, the model always predicts the prior.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    text = column(text_column).cast("string").alias("text")
    examples = positives.select(F.lit(True).alias("label"), text)
    examples = examples.union(unlabelled.select(F.lit(False), text))
    with temporary_snapshot(balanced_sample(examples, max_training_rows)) as sample:
        if sample.select("label").distinct().count() < 2:
            return ToxicityModel(
                pa.array([], pa.string()), np.zeros(0), _log_odds(prior)
            )
        terms = _select_discriminative_terms(sample)
        features = apply_text_udf(
            partial(_extract_features, terms), SparseVectors.SCHEMA, F.col("text")
        )
        rows = sample.withColumns({"order": F.xxhash64("text"), "features": features})
        rows = rows.select("label", "order", "features.*").toArrow()
    rows = rows.sort_by([("label", "ascending"), ("order", "ascending")])
    counts = SparseVectors.from_columns(rows)
    weights, bias = minimise_risk(counts, rows["label"].to_numpy(), prior, len(terms))
    return ToxicityModel(terms.filter(weights > 0), weights[weights > 0], bias)


def minimise_risk(
    counts: SparseVectors, is_positive: np.ndarray, prior: float, num_features: int
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk with projected Adam and return the weights and bias.

    Weights are constrained to be non-negative, so padding with benign words cannot lower a score.
    """
    row_indices = counts.dimensions.owners()
    term_indices = counts.dimensions.values
    params = np.append(np.zeros(num_features), _log_odds(prior))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    l1_penalty = WEIGHT_PENALTY * prior / is_positive.sum()
    for step in range(1, TRAINING_STEPS + 1):
        logit_grads = risk_gradients(
            params[-1] + counts.project([params])[:, 0], is_positive, prior
        )
        weight_grads = (
            np.bincount(
                term_indices, logit_grads[row_indices] * counts.entries, num_features
            )
            + l1_penalty
        )
        gradient = np.append(weight_grads, logit_grads.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        params -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1], float(params[-1])


def risk_gradients(
    log_odds: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk (sigmoid loss) for each text's log-odds.

    If the estimated negative-class risk is below zero, return gradients that raise it instead.
    """
    positive_weights = is_positive * prior / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    scores = sigmoid(log_odds)
    sample_weights = (
        negative_weights - positive_weights
        if negative_weights @ scores >= 0
        else -negative_weights
    )
    return sample_weights * scores * (1 - scores)


def _select_discriminative_terms(sample: DataFrame) -> pa.Array:
    """Select terms significantly overrepresented in positive texts, relative to all terms."""
    texts = sample.select("label", F.col("text").cast("binary"))
    partial_counts = map_partition_batches(
        texts, _count_sample_terms, "term string, uses bigint, confirmed bigint"
    )
    sums = [F.sum(name).alias(name) for name in ("uses", "confirmed")]
    with temporary_snapshot(partial_counts.groupBy("term").agg(*sums)) as counts:
        positive_rate = F.col("confirmed") / F.col("uses")
        base_rate = F.lit(counts.agg(*sums).select(positive_rate).first()[0]).cast(
            "double"
        )
        # A rate of 0 or 1 makes one summand null, from log(0), so treat it as zero.
        log_likelihood_ratio = F.col("uses") * sum(
            F.zeroifnull(observed * (F.log(observed) - F.log(expected)))
            for observed, expected in (
                (positive_rate, base_rate),
                (1 - positive_rate, 1 - base_rate),
            )
        )
        has_min_lift = (
            positive_rate * (1 - base_rate)
            >= MIN_TERM_LIFT * (1 - positive_rate) * base_rate
        )
        candidates = counts.where(has_min_lift & (log_likelihood_ratio >= MIN_EVIDENCE))
        top_terms = (
            candidates.orderBy(log_likelihood_ratio.desc(), "term")
            .limit(MAX_FEATURES)
            .select("term")
        )
        return top_terms.toArrow()["term"].combine_chunks().cast(pa.string())


def _count_sample_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in split_batches(batches, "text"):
        words, word_sets = _word_sets(chunk["text"])
        is_positive = chunk["label"].to_numpy(zero_copy_only=False)[word_sets.owners()]
        doc_counts = np.bincount(word_sets.values, minlength=len(words.different))
        positive_counts = np.bincount(
            word_sets.values[is_positive], minlength=len(words.different)
        )
        for terms in _extract_terms(words.different):
            table = pa.table(
                {"term": terms, "uses": doc_counts, "confirmed": positive_counts}
            ).drop_null()
            groups = table.group_by("term", use_threads=False)
            sums = groups.aggregate([("uses", "sum"), ("confirmed", "sum")])
            for batch in sums.select(
                ["term", "uses_sum", "confirmed_sum"]
            ).to_batches():
                yield dict(zip(table.column_names, batch.columns))


def _word_sets(texts: pa.Array) -> tuple[WordBatch, RaggedArray]:
    """Return the batch's lowercase alphanumeric words and each text's distinct word codes."""
    normalised = normalise_characters(texts, str.isalnum).to_binary().to_pylist()
    words = WordBatch.of(
        pa.array([text.decode("utf-32-le") for text in normalised], pa.large_string())
    )
    return words, words.codes.tally(len(words.different))[0]


def _extract_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words with a trailing space, then stems of each length (null if too short)."""
    strings = words.cast(pa.string())
    yield pc.binary_join_element_wise(strings, "", " ")
    for length in STEM_LENGTHS:
        is_long_enough = pc.greater_equal(pc.utf8_length(strings), length)
        yield pc.if_else(
            is_long_enough, pc.utf8_slice_codeunits(strings, 0, length), None
        )


def _term_counts(vocabulary: pa.Array, texts: pa.Array) -> SparseVectors:
    """Count the distinct words in each text that match each term in `vocabulary`."""
    words, word_sets = _word_sets(texts)
    lookups = [
        pc.index_in(terms, vocabulary).fill_null(-1)
        for terms in _extract_terms(words.different)
    ]
    term_indices = np.column_stack([lookup.to_numpy() for lookup in lookups])
    matched_words = word_sets.where((term_indices >= 0).any(axis=1)[word_sets.values])
    terms = RaggedArray(
        term_indices[matched_words.values].ravel(), matched_words.bounds * len(lookups)
    )
    return SparseVectors(*terms.where(terms.values >= 0).tally(len(vocabulary)))


def _extract_features(vocabulary: pa.Array, texts: pa.Array) -> Columns:
    return _term_counts(vocabulary, texts).to_columns()


def _log_odds(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
