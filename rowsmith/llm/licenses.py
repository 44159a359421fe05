"""Detect license texts and notices in documents, even if they are rewrapped or edited.

A vectorised word-overlap prefilter discards texts that cannot reach the minimum coverage of a
template. In the remaining texts, shared bigrams give candidate start offsets, and patience
alignment at each candidate measures how much of the template appears in order.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from string import ascii_lowercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rowsmith.llm.arrays import RaggedArray, lengths_to_offsets
from rowsmith.llm.batches import Columns, select_id_and_fields, column, apply_text_udf
from rowsmith.llm.license_templates import TEMPLATES, LicenseTemplate
from rowsmith.llm.patience import align
from rowsmith.llm.words import (
    WordBatch,
    byte_lookup_table,
    lower_ascii,
    is_utf8_start_byte,
)

WORD_BYTES = byte_lookup_table((ascii_lowercase + digits).encode())

_MATCH = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, best-match `license` and `coverage`, and all `matches` in text order.

    Words are case-insensitive runs of ASCII letters and digits. Each match has a `license`, the
    `coverage` of the template's words, and `start` and `end` offsets in code points. Overlaps are
    resolved by highest score (aligned minus missing words), then by template order, then by
    earliest position. Full texts are scanned once, with no shuffle.

    Texts with no match, including null and empty ones, get a null license, coverage 0 and an
    empty list. Every input row produces one output row, even if its id is null or duplicated.
    Other columns are ignored, and empty input returns no rows.
    """
    schema = (
        "license string, coverage double, "
        "matches array<struct<license: string, coverage: double, start: bigint, end: bigint>>"
    )
    scanner = _LicenseScanner(templates, min_coverage)
    return select_id_and_fields(
        docs, id_column, apply_text_udf(scanner.scan, schema, column(text_column))
    )


class _Match(NamedTuple):
    """A template match spanning word positions `first` to `last` of a text, inclusive."""

    license: str
    coverage: float
    merit: int
    first: int
    last: int


class _EncodedTemplate:
    """A license template encoded as word ids."""

    def __init__(
        self, name: str, words: np.ndarray, required: np.ndarray, limit: int
    ) -> None:
        self.license = name
        self.words = words.tolist()
        self.required = set(required.tolist())
        if len(words) < 2 or not self.required <= set(self.words):
            raise ValueError(
                f"a template of {name} is too short or lacks a required word"
            )
        self._counts = np.bincount(words, minlength=limit)
        self._pair_places = defaultdict(list)
        for template_pos, bigram in enumerate(pairwise(self.words)):
            self._pair_places[bigram].append(template_pos)

    def coverage_bounds(
        self, distinct_ids: RaggedArray, counts: np.ndarray
    ) -> np.ndarray:
        """Compute an upper bound on each text's template coverage from its word counts."""
        overlap = distinct_ids.sums(
            np.minimum(counts, self._counts[distinct_ids.values])
        )
        required_counts = distinct_ids.sums(
            np.isin(distinct_ids.values, list(self.required))
        )
        return np.where(
            required_counts == len(self.required), overlap / len(self.words), 0
        )

    def matches(self, word_ids: list[int], min_coverage: float) -> Iterator[_Match]:
        """Yield matches at candidate offsets, trying those with the most shared bigrams first."""
        size, matched_positions = len(self.words), set()
        offset_votes = Counter(
            text_pos - template_pos
            for text_pos, bigram in enumerate(pairwise(word_ids))
            for template_pos in self._pair_places.get(bigram, ())
        )
        for offset, _ in offset_votes.most_common():
            if offset + size // 2 in matched_positions:
                continue
            # The narrow window separates repeated occurrences; the wide one allows for insertions.
            windows = [
                (offset - padding, offset + size + padding)
                for padding in (0, 3 + size // 4)
            ]
            candidates = [
                self._align(word_ids, max(low, 0), high, min_coverage)
                for low, high in windows
            ]
            if best := max(
                filter(None, candidates), key=lambda match: match.merit, default=None
            ):
                matched_positions.update(range(best.first, best.last + 1))
                yield best

    def _align(
        self, word_ids: list[int], low: int, high: int, min_coverage: float
    ) -> _Match | None:
        window, size = word_ids[low:high], len(self.words)
        if (len(window) - window.count(-1)) / size < min_coverage:
            return None
        pairs = align(window, self.words)
        if len(pairs) / size < min_coverage or self.required - {
            window[pos] for pos, _ in pairs
        }:
            return None
        first = low + pairs[0][0]
        last = low + pairs[-1][0]
        return _Match(
            self.license, len(pairs) / size, 2 * len(pairs) - size, first, last
        )


class _LicenseScanner:
    """Matches texts to templates, encoding words as template vocabulary ids (-1 if unknown)."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        if not 0 < min_coverage <= 1:
            raise ValueError("the coverage must be above 0 and at most 1")
        texts = [
            text
            for template in templates
            for text in (template.text, template.required)
        ]
        words = WordBatch.of(lower_ascii(pa.array(texts, pa.string())), WORD_BYTES)
        self._vocabulary = words.different
        self._min_coverage = min_coverage
        self._patterns = [
            _EncodedTemplate(
                name,
                words.codes[2 * index],
                words.codes[2 * index + 1],
                len(words.different),
            )
            for index, (name, _, _) in enumerate(templates)
        ]

    def scan(self, texts: pa.Array) -> Columns:
        words = WordBatch.of(lower_ascii(texts), WORD_BYTES)
        vocabulary_ids = (
            pc.index_in(words.different, self._vocabulary).fill_null(-1).to_numpy()
        )
        word_ids = words.codes.with_values(vocabulary_ids[words.codes.values])
        word_counts = word_ids.where(word_ids.values >= 0).tally(len(self._vocabulary))
        matches_by_row = defaultdict(list)
        for template in self._patterns:
            for row in np.flatnonzero(
                template.coverage_bounds(*word_counts) >= self._min_coverage
            ):
                matches_by_row[row] += template.matches(
                    word_ids[row].tolist(), self._min_coverage
                )
        licenses = [None] * len(texts)
        coverages = np.zeros(len(texts))
        spans = [[]] * len(texts)
        for row, matches in matches_by_row.items():
            if best_matches := _drop_overlapping_matches(matches):
                licenses[row], coverages[row] = (
                    best_matches[0].license,
                    best_matches[0].coverage,
                )
                spans[row] = _to_character_spans(words, row, best_matches)
        match_lists = pa.array(spans, pa.list_(_MATCH))
        return {
            "license": pa.array(licenses, pa.string()),
            "coverage": coverages,
            "matches": match_lists,
        }


def _drop_overlapping_matches(matches: list[_Match]) -> list[_Match]:
    """Greedily select non-overlapping matches in descending score order."""
    selected, covered_positions = [], set()
    for match in sorted(matches, key=lambda match: -match.merit):
        positions = range(match.first, match.last + 1)
        if covered_positions.isdisjoint(positions):
            selected.append(match)
            covered_positions.update(positions)
    return selected


def _to_character_spans(
    words: WordBatch, row: int, matches: list[_Match]
) -> list[tuple]:
    """Convert one text's matches to code point spans, sorted by position."""
    code_point_offsets = lengths_to_offsets(is_utf8_start_byte(words.text[row]))
    starts, ends = (
        code_point_offsets[
            words.codes.with_values(byte_offsets)[row] - words.text.bounds[row]
        ]
        for byte_offsets in (words.starts, words.ends)
    )
    return [
        (match.license, match.coverage, starts[match.first], ends[match.last])
        for match in sorted(matches, key=lambda match: match.first)
    ]
