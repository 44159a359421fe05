"""Test the accuracy of the toxicity and language classifiers on held-out documents."""

import zlib
from itertools import product
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest

from rowsmith.llm import queries
from rowsmith.llm.language_id import identify_languages, train_language_identifier
from rowsmith.llm.samples import balanced_sample
from rowsmith.llm.toxicity import (
    DEFAULT_PRIOR,
    risk_gradients,
    score_toxicity,
    train_from_labels,
)
from tests.helpers import collect_multiset, make_df
from tests.llm.corpora import (
    collect_sorted_by_doc_id,
    make_documents,
    generate_text,
    read_documents,
)

# Synthetic languages. Languages in the same family differ by a single syllable.
SYLLABLES = {
    "da": "sk en og de ø",
    "no": "sk en og de kj",
    "sv": "sk en og de ä",
    "es": "la ci os qu ñ",
    "pt": "la ci os qu ão",
    "ja": "の に は を た",
}


def get_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_toxicity_accuracy_on_held_out_documents(spark, sample_dir):
    labels = (
        pq.read_table(f"{sample_dir}/labels.parquet")
        .to_pandas()
        .set_index("doc_id")
        .toxic
    )
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert len(rows) == len(read_documents(sample_dir))
    for row in rows:
        assert row.held_out == (get_fold(row.doc_id, 5) == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert mean(row.predicted for row in held_out_rows if labels[row.doc_id]) >= 0.5
    assert (
        mean(row.predicted for row in held_out_rows if not labels[row.doc_id]) <= 0.02
    )


def test_detects_unlabelled_toxic_texts(spark):
    insults = ["Grobnak!", "zxyl,", "VURPÉ"]  # Made-up words.
    texts = [
        generate_text(50, key) + (insults[key % 3] if key % 5 == 0 else "")
        for key in range(1_000)
    ]
    positive_labels = make_df(
        spark, "doc_id bigint, toxic int", [(key, 1) for key in range(0, 300, 5)]
    )
    model = train_from_labels(make_documents(spark, texts), positive_labels, prior=0.2)
    texts.append(generate_text(30_000, 1) + "grobnak")
    rows = collect_sorted_by_doc_id(score_toxicity(make_documents(spark, texts), model))
    assert [row.predicted for row in rows] == [key % 5 == 0 for key in range(1_001)]


def test_detects_unseen_inflections_of_toxic_stem(spark):
    # A made-up insult with a different suffix in every toxic text.
    texts = [
        generate_text(50, key) + (f"Vürpak{key}" if key % 5 == 0 else "")
        for key in range(1_000)
    ]
    positive_labels = make_df(
        spark, "doc_id bigint, toxic int", [(key, 1) for key in range(0, 300, 5)]
    )
    model = train_from_labels(make_documents(spark, texts), positive_labels, prior=0.2)
    unseen_texts = [
        "VÜRPAKISCH!",
        generate_text(30_000, 1) + "vürpaken",
        "vür pak",
        generate_text(30_000, 1),
    ]
    rows = collect_sorted_by_doc_id(
        score_toxicity(make_documents(spark, unseen_texts), model)
    )
    assert [row.predicted for row in rows] == [1, 1, 0, 0]


@pytest.mark.parametrize("texts", [["?!", "..."], ["?!", "a word"], ["a word", "?!"]])
def test_training_handles_texts_without_words(spark, texts):
    docs = make_documents(spark, texts)
    labels = make_df(spark, "doc_id bigint, toxic int", [(0, 1)])
    first, second = score_toxicity(docs, train_from_labels(docs, labels)).collect()
    assert 0 <= first.score == second.score < 0.5


def test_gradients_reverse_when_non_toxic_risk_is_negative():
    is_positive = np.array([True, False, False])
    assert np.sign(
        risk_gradients(np.array([0.0, 0, 0]), is_positive, 0.3)
    ).tolist() == [-1, 1, 1]
    assert np.sign(
        risk_gradients(np.array([4.0, -4, -4]), is_positive, 0.3)
    ).tolist() == [1, -1, -1]


def test_scores_default_to_prior_without_positive_labels(spark):
    docs = make_documents(spark, [None, "some words"])
    labels = make_df(
        spark, "doc_id bigint, toxic int", [(None, 1), (0, None), (1, 0), (1, 0)]
    )
    scores = score_toxicity(docs, train_from_labels(docs, labels)).collect()
    assert [row.score for row in scores] == pytest.approx([DEFAULT_PRIOR] * 2)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    skewed_text_expr = "string(id * sign(id % 3)) AS text"
    df = spark.range(30_000).selectExpr("id % 100 = 1 AS label", skewed_text_expr)
    sample = collect_multiset(balanced_sample(df, 200))
    assert sample == collect_multiset(balanced_sample(df.repartition(3), 200)) and set(
        sample.values()
    ) == {1}
    assert all(
        70 < sum(label == target for label, _ in sample) < 130
        for target in (True, False)
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    docs = read_documents(sample_dir)
    rows = queries.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(docs) and all(0 <= row.score <= 1 for row in rows)
    assert all(row.held_out == (get_fold(row.doc_id, 4) == 2) for row in rows)
    assert (
        mean(row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out)
        > 0.98
    )


def test_distinguishes_related_languages_and_scores_unknown_languages_low(spark):
    def generate_examples(seeds):
        cases = product(SYLLABLES, seeds)
        return [
            (lang, generate_text(30, seed, SYLLABLES[lang].split()))
            for lang, seed in cases
        ]

    training_rows = [
        *generate_examples(range(30)),
        (None, "sken"),
        ("xx", None),
        ("xx", "123"),
    ]
    model = train_language_identifier(
        make_df(spark, "lang string, text string", training_rows)
    )
    classifier_counts = {
        family.languages: len(family.duels) for family in model.families
    }
    assert classifier_counts == {("da", "no", "sv"): 3, ("es", "pt"): 1, ("ja",): 0}
    langs, texts = zip(*generate_examples(range(30, 40)))
    unidentifiable_texts = ["чужой язык", None, "", "12 ?! 🔑"]
    rows = collect_sorted_by_doc_id(
        identify_languages(
            make_documents(spark, [*unidentifiable_texts, *texts]), model
        )
    )
    assert rows[0].lang_pred in SYLLABLES and rows[0].score < 0.4
    assert [row[1:] for row in rows[1:4]] == [("und", 0)] * 3
    assert tuple(row.lang_pred for row in rows[4:]) == langs
    assert min(row.score for row in rows[4:]) > 0.8
