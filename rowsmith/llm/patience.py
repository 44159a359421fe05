"""Alignment of two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise

IndexPair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[IndexPair]:
    """Return index pairs of matching words, ascending in both sequences.

    Words that occur exactly once in each sequence are anchors, and their longest increasing
    subsequence is kept. The gaps between them are aligned the same way, since a word that repeats
    overall may be unique within a gap. A gap without anchors is matched inward from its ends.
    """
    aligned: list[IndexPair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        if not text_span or not template_span:
            continue
        text_index, template_index = _unique_word_positions(
            text, text_span
        ), _unique_word_positions(template, template_span)
        anchors = [
            (pos, template_index[word])
            for word, pos in text_index.items()
            if word in template_index
        ]
        end_matches = [
            (text_span[i], template_span[i])
            for i in (0, -1)
            if text[text_span[i]] == template[template_span[i]]
        ]
        if matches := longest_increasing_subsequence(anchors) or end_matches[:1]:
            aligned += matches
            bounds = [
                (text_span.start - 1, template_span.start - 1),
                *matches,
                (text_span.stop, template_span.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(bounds)
            ]
    return sorted(aligned)


def longest_increasing_subsequence(pairs: Sequence[IndexPair]) -> list[IndexPair]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    pile_indices = []
    for _, value in pairs:
        pile = bisect_left(pile_tops, value)
        pile_tops[pile : pile + 1] = [value]
        pile_indices.append(pile)
    subsequence: list[IndexPair] = []
    for pair, pile in zip(reversed(pairs), reversed(pile_indices)):
        if pile == len(pile_tops) - 1 - len(subsequence):
            subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], span: range
) -> dict[Hashable, int]:
    """Map each word that occurs exactly once in `span` to its position, in order of occurrence."""
    seen: dict[Hashable, int | None] = {}
    for pos in span:
        seen[words[pos]] = None if words[pos] in seen else pos
    return {word: pos for word, pos in seen.items() if pos is not None}
