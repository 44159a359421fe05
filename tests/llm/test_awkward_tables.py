"""Test every operator on nulls, duplicates, very long texts, column collisions and empty tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowsmith.llm.exact_dedup import ExactDeduplicator
from rowsmith.llm.language_id import identify_languages, train_language_identifier
from rowsmith.llm.licenses import scan_licenses
from rowsmith.llm.lm_scoring import score_texts
from rowsmith.llm.locators import AppendOnlyParquetTable
from rowsmith.llm.packing import pack_along_curve
from rowsmith.llm.piece_sampling import encode_sampled
from rowsmith.llm.repetition import measure_repetition
from rowsmith.llm.simhash import group_near_duplicates
from rowsmith.llm.tables import PIECE_MODEL, WORD_TOKENIZER, vocabulary_path
from rowsmith.llm.token_counts import count_tokens
from rowsmith.llm.toxicity import score_toxicity, train_from_labels
from rowsmith.sources.store import Store
from tests.helpers import make_df, collect_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

PIECES = vocabulary_path(PIECE_MODEL)
WORDS = vocabulary_path(WORD_TOKENIZER)
ROWS = [
    *(
        (key, text, ["en", None, "de"][key % 3])
        for key, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[(50, "a repeated row", "en")] * 2,
    (51, "one id", "en"),
    (51, "for two texts", "en"),
    (None, "no id", "fr"),
    (None, None, None),
    (2**63 - 1, generate_text(160_000, 1), "en"),
    (-(2**63), "ab" * 5_000, "en"),
]


def toxicity(docs):
    labels = docs.select(
        "doc_id", F.nullif(F.col("doc_id") % 3, F.lit(2)).alias("toxic")
    )
    return score_toxicity(docs, train_from_labels(docs, labels))


def exact_groups(docs):
    deduplicator = ExactDeduplicator(
        AppendOnlyParquetTable.holding(docs), Store(docs.sparkSession)
    )
    return deduplicator.ingest().verdicts().drop("kept", "file", "row")


def first_pieces(docs):
    return (
        pack_along_curve(docs, WORDS, 1)
        .where("start = 0")
        .select("doc_id", "doc_tokens")
    )


OPERATORS = {
    "toxicity": toxicity,
    "repetition": measure_repetition,
    "model scores": lambda docs: score_texts(docs, PIECES),
    "packing": first_pieces,
    "near copies": group_near_duplicates,
    "sampled pieces": lambda docs: encode_sampled(docs, PIECES).where("lossless"),
    "token counts": lambda docs: count_tokens(docs, PIECES),
    "copies": exact_groups,
    "licenses": scan_licenses,
    "languages": lambda docs: identify_languages(docs, train_language_identifier(docs)),
}


@pytest.mark.parametrize("rows", [ROWS, []], ids=["awkward", "empty"])
@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_row_and_identical_results_for_duplicates(
    spark, name, rows
):
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, lang string", rows)
    )
    result = OPERATORS[name](docs.coalesce(2))
    result_rows = collect_tuples(result)
    assert len(set(result.columns)) == len(result.columns)
    assert Counter(row[0] for row in result_rows) == Counter(row[0] for row in rows)
    assert "clash" not in {
        value for row in result_rows for value in row if isinstance(value, str)
    }
    duplicates = [row for row in result_rows if row[0] == 50]
    assert duplicates[:1] == duplicates[1:]
