"""Two-stage language identification: predict the family, then the language within it.

Each family has a one-vs-rest linear support vector machine (SVM). Closely related languages share
most of the features that distinguish their family, so one-vs-one SVMs learn the differences
between each pair and vote on the language. All SVMs use hashed character n-grams of the full text.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.arrays import RaggedArray, SparseVectors, sigmoid
from rowsmith.llm.batches import Columns, select_id_and_fields, column, apply_text_udf
from rowsmith.llm.samples import balanced_sample
from rowsmith.llm.words import SPACE, normalise_characters

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 4_000

# ISO 639-1 codes grouped by language family. An unlisted language forms its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
SVM_COST = 10.0
MAX_EPOCHS = 30
TOLERANCE = 0.05
# Scale factor that converts margins to log-odds.
MARGIN_SCALE = 4.0
# Unknown languages have margins near zero, so a confident family prediction must exceed this.
FAMILY_MARGIN = 0.25

_ROLLING_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class FamilyClassifier:
    """A language family's one-vs-rest SVM and the one-vs-one SVMs for its language pairs."""

    languages: tuple[str, ...]
    against_rest: np.ndarray
    duels: list[np.ndarray]

    def vote(self, vectors: SparseVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted language and its minimum margin (the largest breaks ties)."""
        votes = np.zeros((len(vectors), len(self.languages)))
        min_margins = np.full_like(votes, np.inf)
        pairs = combinations(range(len(self.languages)), 2)
        for (positive, negative), margins in zip(pairs, vectors.project(self.duels).T):
            for language, signed_margins in ((positive, margins), (negative, -margins)):
                votes[:, language] += signed_margins > 0
                min_margins[:, language] = np.minimum(
                    min_margins[:, language], signed_margins
                )
        min_margins[votes < votes.max(axis=1, keepdims=True)] = -np.inf
        return np.array(self.languages, object)[
            min_margins.argmax(axis=1)
        ], min_margins.max(axis=1)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language identification model. Each SVM's weights take 256 KiB."""

    families: list[FamilyClassifier]

    def identify(self, text: Column) -> Column:
        """Return a struct of `lang_pred` and `score`, the product of both stages' 0-1 confidences.

        Texts that are null or contain no letters get `und` with score 0, as do all texts if the
        model has no languages. Exact ties go to the family and language that sort first.
        """
        return apply_text_udf(self._identify, "lang_pred string, score double", text)

    def _identify(self, texts: pa.Array) -> Columns:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            vectors = ngram_vectors(texts)
            margins = vectors.project([family.against_rest for family in self.families])
            family_indices = np.where(
                vectors.dimensions.lengths > 0, margins.argmax(axis=1), -1
            )
            for index, family in enumerate(self.families):
                rows = np.flatnonzero(family_indices == index)
                languages[rows], language_margins = family.vote(vectors.take(rows))
                stage_margins = np.stack(
                    [margins[rows, index] - FAMILY_MARGIN, language_margins]
                )
                scores[rows] = sigmoid(MARGIN_SCALE * stage_margins).prod(axis=0)
        return {"lang_pred": languages, "score": scores}


def identify_languages(
    docs: DataFrame,
    model: LanguageIdentifier,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and the fields of `LanguageIdentifier.identify` in a single scan.

    Every input row produces one output row, even if its id is null or duplicated. Other columns
    are ignored, and empty input returns no rows.
    """
    return select_id_and_fields(docs, id_column, model.identify(column(text_column)))


def train_language_identifier(
    labelled_docs: DataFrame,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
    max_training_rows: int = MAX_TRAINING_ROWS,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageIdentifier:
    """Train the SVMs on a sample of `max_training_rows` texts, balanced across languages.

    Rows with a null language or no letters in their text are ignored.
    """
    examples = labelled_docs.select(
        column(language_column).cast("string").alias("label"),
        column(text_column).cast("string").alias("text"),
    )
    sample = balanced_sample(
        examples.where(has_letter(F.col("text"))), max_training_rows
    )
    vector = apply_text_udf(_vector_columns, SparseVectors.SCHEMA, F.col("text"))
    rows = sample.withColumns({"order": F.xxhash64("label", "text"), "vector": vector})
    rows = rows.select("label", "order", "vector.*").toArrow().sort_by("order")
    vectors = SparseVectors.from_columns(rows)
    labels = rows["label"].to_numpy()
    sampled_languages = set(labels)
    groups = [
        sorted(sampled_languages.intersection(members)) for members in families.values()
    ]
    groups += [[language] for language in sampled_languages.difference(*groups)]
    classifiers = [
        _fit_family(vectors, labels, group) for group in sorted(groups) if group
    ]
    return LanguageIdentifier(classifiers)


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def ngram_vectors(texts: pa.Array) -> SparseVectors:
    """Return hashed character n-grams of lowercased letter runs, each followed by one space."""
    normalised = normalise_characters(texts, str.isalpha).ending_in(SPACE)
    is_letter = normalised.values != SPACE
    characters = normalised.where(is_letter | np.roll(is_letter, 1))
    start_offsets = characters.bounds[:-1][characters.lengths > 0]
    features = np.empty((len(characters.values), MAX_NGRAM_LENGTH), np.uint32)
    hashes = np.zeros_like(characters.values)
    for length in range(MAX_NGRAM_LENGTH):
        hashes = np.roll(hashes, 1)
        hashes[start_offsets] = length
        hashes = (hashes + characters.values) * _ROLLING_HASH_MULTIPLIER
        features[:, length] = hashes >> (32 - FEATURE_BITS)
    features_by_text = RaggedArray(
        features.ravel(), characters.bounds * MAX_NGRAM_LENGTH
    )
    return SparseVectors.from_features(features_by_text, 1 << FEATURE_BITS)


def fit_svm(vectors: SparseVectors, targets: np.ndarray) -> np.ndarray:
    """Fit a hinge-loss linear SVM by dual coordinate descent (Hsieh et al. 2008).

    Targets are +1 or -1, or 0 to skip a row. There is no bias term, so a text that resembles
    neither class gets a margin near zero.
    """
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = np.zeros(len(targets))
    feature_values = vectors.dimensions.with_values(vectors.entries)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_delta = 0.0
        for row in rng.permutation(np.flatnonzero(targets)):
            indices = vectors.dimensions[row]
            signed_values = feature_values[row] * int(targets[row])
            # The vectors have unit norm, so the optimal unclipped step is 1 - margin.
            step = 1 - float(weights.take(indices) @ signed_values)
            delta = min(max(step, -duals[row]), SVM_COST - duals[row])
            if delta:
                duals[row] += delta
                weights[indices] += delta * signed_values
                max_delta = max(max_delta, abs(delta))
        if max_delta < TOLERANCE:
            break
    return weights


def _fit_family(
    vectors: SparseVectors, labels: np.ndarray, languages: list[str]
) -> FamilyClassifier:
    masks = [(labels == language).astype(int) for language in languages]
    pairwise_svms = [
        fit_svm(vectors, positive - negative)
        for positive, negative in combinations(masks, 2)
    ]
    return FamilyClassifier(
        tuple(languages), fit_svm(vectors, 2 * sum(masks) - 1), pairwise_svms
    )


def _vector_columns(texts: pa.Array) -> Columns:
    return ngram_vectors(texts).to_columns()
