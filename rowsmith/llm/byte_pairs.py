"""Vectorised byte-pair encoding (BPE) of plain words, which avoids most tokenizer calls."""

from __future__ import annotations

from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowsmith.llm.arrays import RaggedArray

# Latin and Cyrillic letters that normalisation preserves and that lowercase to one character.
LETTERS = ascii_letters + "".join(
    letter
    for letter in map(chr, [*range(0xC0, 0x180), *range(0x400, 0x460)])
    if letter.isalpha() and len(letter.lower()) == 1
)
PUNCTUATION = ".,;:!?"
MAX_WORD_BYTES = 64

# Means "end of word" as a token id, and "no merge rule" as a rank.
SENTINEL = 0xFFFF
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BUCKET_SHIFT = 14


class MergeTable:
    """BPE rules as (left, right, merged) ids in rank order. Ids and ranks are below `SENTINEL`."""

    def __init__(self, rules: np.ndarray) -> None:
        left, right, self._merged = np.array(rules, np.uint32).T
        keys = _hash_pairs(left, right)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], ~np.uint32(0))
        self._ranks = np.append(order, SENTINEL).astype(np.uint32)
        buckets = np.arange(0, 1 << 32, 1 << _BUCKET_SHIFT)
        self._bucket_starts = np.searchsorted(self._keys, buckets).astype(np.uint16)

    def apply(self, words: RaggedArray) -> RaggedArray:
        """Merge each row's lowest-ranked pair, leftmost on ties, until no rule applies.

        Rows of equal length are processed as one matrix, then move to the next shorter group.
        """
        words = words.with_values(words.values.astype(np.uint32)).ending_in(SENTINEL)
        initial = self._cells(words.values, np.roll(words.values, -1))
        lengths = words.lengths
        result = np.full(len(initial), SENTINEL, np.uint16)
        packed, starts = initial[:0], words.bounds[:0]
        for width in range(lengths.max(initial=0), 1, -1):
            new_starts = words.bounds[:-1][lengths == width]
            offsets = np.arange(width)
            packed = np.append(packed, initial.take(new_starts[:, None] + offsets))
            starts = np.append(starts, new_starts)
            rows = packed.reshape(-1, width)
            best = rows.argmin(axis=1) + np.arange(0, len(packed), width)
            can_merge = packed.take(best) >> 16 != SENTINEL
            result[starts[~can_merge, None] + offsets] = rows[~can_merge] & SENTINEL
            best, starts = best[can_merge], starts[can_merge]
            merged = self._merged.take(packed.take(best) >> 16)
            packed[best] = self._cells(merged, packed.take(best + 2) & SENTINEL)
            packed[best - 1] = self._cells(packed.take(best - 1) & SENTINEL, merged)
            keep_mask = np.repeat(can_merge, width)
            keep_mask[best + 1] = False
            packed = packed[keep_mask]
        return words.with_values(result).where(result != SENTINEL)

    def _cells(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Pack each pair's merge rank into the high 16 bits and its left id into the low 16."""
        keys = _hash_pairs(left, right)
        slots = self._bucket_starts.take(keys >> _BUCKET_SHIFT).astype(np.intp)
        pending = np.flatnonzero(self._keys.take(slots) < keys)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._keys.take(slots[pending]) < keys[pending]]
        missing = (self._keys.take(slots) != keys) * np.uint32(SENTINEL)
        return (self._ranks.take(slots) | missing) << 16 | left


class PlainWordEncoder:
    """Encodes plain words to match a lowercasing, byte-level BPE model with an end-of-word suffix.

    A plain word is a run of `LETTERS`, optionally followed by one `PUNCTUATION` character.
    """

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        alphabet = _byte_alphabet()
        self._inner = np.array([vocab[symbol] for symbol in alphabet], np.uint16)
        self._final = np.array(
            [vocab[symbol + suffix] for symbol in alphabet], np.uint16
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )

    @staticmethod
    def supports(model: dict) -> bool:
        """Return whether a `tokenizers` file's `model` section has a supported type and size."""
        suffix = model.get("end_of_word_suffix")
        vocab = model["vocab"]
        if not suffix or any(
            map(model.get, ["continuing_subword_prefix", "ignore_merges"])
        ):
            return False
        has_bytes = all(
            symbol in vocab and symbol + suffix in vocab for symbol in _byte_alphabet()
        )
        return (
            has_bytes
            and max(vocab.values()) < SENTINEL
            and 0 < len(model["merges"]) < SENTINEL
        )

    @staticmethod
    def accepts(words: pa.Array) -> np.ndarray:
        """Return a mask of plain words up to `MAX_WORD_BYTES`. Invalid UTF-8 never matches."""
        is_plain = pc.match_substring_regex(
            _as_strings(words), f"^[{LETTERS}]+[{PUNCTUATION}]?$"
        )
        is_short = pc.less_equal(pc.binary_length(words), MAX_WORD_BYTES)
        return pc.and_(is_plain, is_short).to_numpy(zero_copy_only=False)

    def encode(self, words: pa.Array) -> RaggedArray:
        """Encode plain words as token ids. The last letter and any punctuation each end a token."""
        data = RaggedArray.from_binary(pc.utf8_lower(_as_strings(words)))
        last = data.bounds[1:] - 1
        ends = np.append(
            last, last[np.isin(data.values[last], list(PUNCTUATION.encode()))] - 1
        )
        symbols = self._inner.take(data.values)
        symbols[ends] = self._final.take(data.values[ends])
        return self._merges.apply(data.with_values(symbols))


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a collision-free, evenly distributed hash of each id pair."""
    return (left << 16 | right) * _HASH_MULTIPLIER


def _as_strings(words: pa.Array) -> pa.Array:
    return words.cast(pa.large_string(), safe=False)


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary symbol: itself if visible, else a code point from U+0100 up."""
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        (
            symbol
            if symbol.isprintable() and symbol != " "
            else chr(next(fallback_code_points))
        )
        for symbol in map(chr, range(0x100))
    ]
