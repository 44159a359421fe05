"""Repetition metrics match a reference implementation that counts n-grams explicitly."""

from collections import Counter
from random import Random

import pytest

from rowsmith.llm.queries import repetition_quality
from rowsmith.llm.repetition import NGRAM_LIMITS, RepetitionRules, measure_repetition
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    make_documents,
    generate_text,
    read_documents,
    split_words,
)


def compute_expected_repetition_metrics(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    word_chars = sum(map(len, words))

    def find_repeated_positions(length, include_first):
        ngrams = list(zip(*(words[start:] for start in range(length))))
        counts = Counter(ngrams)
        first_positions = {ngram: i for i, ngram in reversed(list(enumerate(ngrams)))}
        starts = (i for i, ngram in enumerate(ngrams) if counts[ngram] > 1)
        starts = (i for i in starts if include_first or first_positions[ngrams[i]] < i)
        return {i + offset for i in starts for offset in range(length)}

    duplicate_lines = [
        line for i, line in enumerate(lines) if split_words(line) and line in lines[:i]
    ]
    result = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(find_repeated_positions(8, include_first=True)),
        "dup_line_share": len("".join(split_words(" ".join(duplicate_lines))))
        / max(word_chars, 1),
    }
    base_failed = len(words) < 20 or 100 * result["n_repeat_words"] > 30 * len(words)
    passes_rules = not base_failed and result["dup_line_share"] <= 0.2
    for length, limit in NGRAM_LIMITS.items():
        share = sum(
            len(words[i]) for i in find_repeated_positions(length, include_first=False)
        ) / max(word_chars, 1)
        result[f"dup_{length}gram_share"] = share
        passes_rules &= share <= limit
    return result | {"base_failed": base_failed, "kept": passes_rules}


def test_metrics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS, "x " * 8, "x " * 9, "x " * 9, generate_text(40, 1) * 2]
    texts += [
        "".join(rng.choices(["a ", "bé ", "a\n"], k=size)) for size in range(0, 200, 7)
    ]
    for row in measure_repetition(make_documents(spark, texts)).collect():
        assert row.asDict() == {
            "doc_id": row.doc_id
        } | compute_expected_repetition_metrics(texts[row.doc_id])


def test_metrics_match_reference_on_stored_corpus(spark, small_dir):
    docs = read_documents(small_dir)
    rows = repetition_quality(spark, small_dir).collect()
    assert (
        len(rows) == len(docs) and 0.8 < sum(row.kept for row in rows) / len(rows) < 1
    )
    for row in rows:
        assert row.asDict() == {
            "doc_id": row.doc_id
        } | compute_expected_repetition_metrics(docs[row.doc_id]["text"])


def test_base_rule_accepts_values_at_threshold(spark):
    def make_text(repeated_words, total_words):
        return " ".join(
            map(str, [*range(total_words - repeated_words), *range(repeated_words)])
        )

    texts = [make_text(0, 19), make_text(0, 20), make_text(9, 60), make_text(9, 59)]
    rows = collect_sorted_by_doc_id(measure_repetition(make_documents(spark, texts)))
    assert [row.base_failed for row in rows] == [True, False, False, True]


@pytest.mark.parametrize("limits, kept", [(NGRAM_LIMITS, False), ({}, True)])
def test_short_repeats_pass_base_rule_but_exceed_ngram_limits(spark, limits, kept):
    docs = make_documents(
        spark, [" ".join(f"click here to win big {number}" for number in range(30))]
    )
    [row] = measure_repetition(docs, RepetitionRules(max_ngram_shares=limits)).collect()
    assert (row.base_failed, row.kept) == (False, kept)
