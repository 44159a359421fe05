"""The pipeline applies each stage's filtering, and every stage except the last preserves full rows."""

import pytest

import corpus_pipeline
from tests.helpers import collect_multiset, make_df
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.llm.test_packing import assert_valid_packing

SCHEMA = "doc_id bigint, text string, lang string"
STAGES = dict(corpus_pipeline.STAGES)
LONG_TEXT = generate_text(50_000, 99)
CLEAN_DOCS = [
    *((doc_id, generate_text(60, doc_id), "en") for doc_id in range(10)),
    *(
        (doc_id, generate_text(60, doc_id, ["la", "ci", "os", "qu"]), "es")
        for doc_id in range(10, 20)
    ),
]
UNKNOWN_LANGUAGE_DOC = (40, generate_text(60, 40, ["чу", "жо", "яз", "ык"]), None)
NULL_ID_DOC = (None, generate_text(60, 41), None)


def test_full_pipeline_packs_exactly_the_retained_documents(spark, tmp_path):
    retained_rows = [
        *CLEAN_DOCS[1:],
        (30, CLEAN_DOCS[0][1].upper(), "en"),
        (31, LONG_TEXT, "en"),
    ]
    dropped_rows = [
        CLEAN_DOCS[0],
        (32, f"{LONG_TEXT} more", "en"),
        (33, None),
        (34, "th " * 50),
        UNKNOWN_LANGUAGE_DOC,
    ]
    make_df(spark, SCHEMA, retained_rows + dropped_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert_valid_packing(
        pieces, {doc_id: text for doc_id, text, _ in retained_rows}, 2048
    )


@pytest.mark.parametrize(
    "name, staying, going",
    [
        (
            "quality_rules",
            [*CLEAN_DOCS, CLEAN_DOCS[0], NULL_ID_DOC],
            [(1, None, None), (2, "", "en")],
        ),
        (
            "language_id",
            [*CLEAN_DOCS, CLEAN_DOCS[0], NULL_ID_DOC],
            [UNKNOWN_LANGUAGE_DOC, (1, None, "en"), (2, "1 2", "en")],
        ),
        (
            "language_id",
            [NULL_ID_DOC, UNKNOWN_LANGUAGE_DOC],
            [(1, None, None), (2, "", None)],
        ),
        (
            "exact_dedup",
            [(1, "a", "en"), (1, "b", None), (None, "c", None), (3, None, None)],
            [(1, "a", "en"), (None, "B", None), (None, "c", None), (2, "", None)],
        ),
        (
            "simhash_near_dedup",
            [(1, "a", "en"), (1, "b", None), (None, "c", None), (2, None, None)],
            [(1, "a", "en"), (None, " B", None), (None, "c", None), (3, "", None)],
        ),
    ],
)
def test_stage_preserves_full_rows_regardless_of_ids_and_columns(
    spark, name, staying, going
):
    docs = with_conflicting_columns(make_df(spark, SCHEMA, going + staying))
    expected = with_conflicting_columns(make_df(spark, SCHEMA, staying))
    result = STAGES[name](spark, docs, "unused")
    assert result.dtypes == docs.dtypes and collect_multiset(
        result
    ) == collect_multiset(expected)


def test_packing_handles_null_ids_null_texts_and_duplicate_rows(spark):
    docs = make_df(spark, SCHEMA, [(None, None), (1, "cat"), (1, "cat")])
    pieces = STAGES["packing"](spark, with_conflicting_columns(docs), "unused")
    assert collect_multiset(pieces.select("doc_id", "start", "length")) == {
        (None, 0, 1): 1,
        (1, 0, 2): 2,
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_df(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
