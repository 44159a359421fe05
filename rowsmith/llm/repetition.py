"""Repetition quality filters based on the duplicate n-grams and lines within a text."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from rowsmith.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    find_run_starts,
    splitmix64,
)
from rowsmith.llm.batches import Columns, select_id_and_fields, column, apply_text_udf
from rowsmith.llm.words import NEWLINE, WordBatch, byte_lookup_table, is_utf8_start_byte

SYMBOLS = byte_lookup_table(b"#*$%&|<>")

# Maximum fraction of a text's characters in duplicate n-grams, by n-gram length. Short n-grams
# repeat in any long prose, so their thresholds are higher.
NGRAM_LIMITS = {2: 0.80, 3: 0.50, 4: 0.35, 5: 0.25, 6: 0.22, 8: 0.20, 10: 0.18}

_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepetitionRules:
    """Filter thresholds. The first three fields define the base rule; the rest limit coverage."""

    min_words: int = 20
    window: int = 8
    max_window_percent: int = 30
    max_ngram_shares: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)
    max_line_share: float = 0.20


def measure_repetition(
    docs: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and the fields of `repetition_of`, in one scan with no shuffle.

    Each input row produces one output row, even if its id is null or duplicated. Other columns
    are ignored, and an empty input returns no rows.
    """
    return select_id_and_fields(
        docs, id_column, repetition_of(column(text_column), rules)
    )


def repetition_of(text: Column, rules: RepetitionRules = RepetitionRules()) -> Column:
    """Return a struct of repetition metrics and pass/fail flags for the full text.

    Words are split on ASCII whitespace and compared exactly. Characters are code points in words.

    - `n_words`, `word_chars`, and `n_symbols`: counts of words, characters and `#*$%&|<>` symbols.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words in repeated windows, including the first occurrence.
    - `dup_line_share` and `dup_<n>gram_share`: the fraction of characters in lines or n-grams
      that occurred earlier. A character covered by several overlapping n-grams counts once.
    - `base_failed`: the text has too few words, or too many in repeated windows.
    - `kept`: the base rule passes and no fraction exceeds its threshold. Thresholds are inclusive.

    A null or empty text has all-zero metrics, so it fails the minimum word count.
    """
    ngram_fields = "".join(
        f"dup_{length}gram_share double, " for length in rules.max_ngram_shares
    )
    schema = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        f"n_repeat_words bigint, base_failed boolean, kept boolean, {ngram_fields}dup_line_share double"
    )
    return apply_text_udf(partial(_compute_repetition_metrics, rules), schema, text)


def _compute_repetition_metrics(rules: RepetitionRules, texts: pa.Array) -> Columns:
    words = WordBatch.of(texts)
    codes = words.codes
    word_bytes = RaggedArray.from_binary(words.different)
    char_offsets = lengths_to_offsets(
        word_bytes.sums(is_utf8_start_byte(word_bytes.values))[codes.values]
    )
    word_chars = np.diff(char_offsets[codes.bounds])

    def sum_by_document(starts: np.ndarray, values: np.ndarray) -> np.ndarray:
        return RaggedArray(starts, np.searchsorted(starts, codes.bounds)).sums(values)

    def compute_coverage(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        covered_chars = sum_by_document(
            starts, char_offsets[ends] - char_offsets[starts]
        )
        return covered_chars / np.maximum(word_chars, 1)

    line_starts, line_ends = _find_repeated_lines(words)
    metrics = {
        "n_words": codes.lengths,
        "word_chars": word_chars,
        "n_symbols": codes.sums(
            word_bytes.sums(SYMBOLS[word_bytes.values])[codes.values]
        ),
        "n_dup_lines": sum_by_document(line_starts, np.ones_like(line_starts)),
        "dup_line_share": compute_coverage(line_starts, line_ends),
    }
    within_limits = metrics["dup_line_share"] <= rules.max_line_share
    max_length = max([rules.window, *rules.max_ngram_shares])
    for length, repeated_starts, dup_starts in _find_repeated_ngrams(codes, max_length):
        if length == rules.window:
            covered_words = _disjoint_ends(repeated_starts, length) - repeated_starts
            metrics["n_repeat_words"] = sum_by_document(repeated_starts, covered_words)
        if length in rules.max_ngram_shares:
            coverage = metrics[f"dup_{length}gram_share"] = compute_coverage(
                dup_starts, _disjoint_ends(dup_starts, length)
            )
            within_limits &= coverage <= rules.max_ngram_shares[length]
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_window_percent * codes.lengths
    )
    base_failed = (codes.lengths < rules.min_words) | is_repetitive
    return metrics | {"base_failed": base_failed, "kept": within_limits & ~base_failed}


def _find_repeated_ngrams(
    codes: RaggedArray, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Find the start positions of n-grams that repeat within their text, for each length.

    Yields (length, starts of all occurrences, starts excluding first occurrences).

    The rolling hash is extended by one word per length. An n-gram can only repeat if its prefix
    does, so most candidates are pruned in the first iterations.
    """
    doc_indices = codes.owners()
    word_hashes = splitmix64(codes.values)
    text_ends = codes.bounds[1:][doc_indices]
    starts = np.arange(len(doc_indices))
    hashes = splitmix64(~doc_indices)
    for length in range(1, max_length + 1):
        in_bounds = starts + length <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = (
            hashes[in_bounds] * _ROLLING_HASH_MULTIPLIER
            + word_hashes[starts + (length - 1)]
        )
        is_repeated, seen_before = _flag_duplicate_keys(hashes)
        yield length, starts[is_repeated], starts[seen_before]
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]


def _find_repeated_lines(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of lines that duplicate an earlier line in the same text."""
    bounds = np.append(0, np.flatnonzero(words.text.values == NEWLINE) + 1)
    line_codes = (
        RaggedArray(words.text.values, bounds)
        .to_binary()
        .dictionary_encode()
        .indices.to_numpy()
    )
    doc_indices = np.searchsorted(words.text.bounds, bounds[:-1], side="right")
    _, seen_before = _flag_duplicate_keys(doc_indices * len(line_codes) + line_codes)
    word_bounds = np.searchsorted(words.starts, bounds)
    is_duplicate = seen_before & (np.diff(word_bounds) > 0)
    return word_bounds[:-1][is_duplicate], word_bounds[1:][is_duplicate]


def _flag_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each key occurs more than once, and whether it occurred earlier."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    first_indices = np.minimum.reduceat(order, starts)
    seen_before = np.ones(len(keys), bool)
    seen_before[first_indices] = False
    is_repeated = seen_before.copy()
    is_repeated[first_indices[np.diff(starts, append=len(keys)) > 1]] = True
    return is_repeated, seen_before


def _disjoint_ends(starts: np.ndarray, length: int) -> np.ndarray:
    """Return n-gram end positions, each clipped to the next start. `starts` must be ascending."""
    ends = starts + length
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends
