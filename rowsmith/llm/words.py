"""Split batches of text into words and cache expensive computations per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowsmith.llm.arrays import RaggedArray, lengths_to_offsets

SPACE, NEWLINE = b" \n"

# At this capacity, cached words and their results use about 35 MB per Python worker.
WORD_CACHE_BYTES = 18 << 20


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for `members`."""
    return np.isin(np.arange(256), list(members))


NOT_WHITESPACE = ~byte_lookup_table(b" \t\n\v\f\r")


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return (data & 0xC0) != 0x80


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    text = RaggedArray.from_binary(texts)
    return text.with_values(
        np.frombuffer(text.values.tobytes().lower(), np.uint8)
    ).to_binary()


def normalise_characters(texts: pa.Array, wanted: Callable[[str], bool]) -> RaggedArray:
    """Return lowercase code points per text, replacing characters that fail `wanted` with spaces."""
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    char_map = (np.bincount(code_points) > 0).astype(np.uint32)
    for code_point in np.flatnonzero(char_map).tolist():
        char_map[code_point] = (
            ord(chr(code_point).lower()[0]) if wanted(chr(code_point)) else SPACE
        )
    return RaggedArray(
        char_map[code_points], lengths_to_offsets([len(text) for text in decoded])
    )


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words for a batch of texts.

    `text` holds each text's bytes with a trailing newline, and `starts` and `ends` are the byte
    offsets of each word. `codes` has one row per text, holding indices into the distinct words
    in `different`.
    """

    text: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    codes: RaggedArray
    different: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_WHITESPACE) -> WordBatch:
        """Split texts into runs of `word_bytes` (by default, anything but ASCII whitespace)."""
        text = RaggedArray.from_binary(texts).ending_in(NEWLINE)
        boundaries = np.flatnonzero(
            np.diff(word_bytes.take(text.values), prepend=False)
        )
        words_and_gaps = RaggedArray(
            text.values, np.append(boundaries, len(text.values))
        ).to_binary()
        encoded = words_and_gaps.take(
            np.arange(0, len(boundaries), 2)
        ).dictionary_encode()
        starts, ends = boundaries[::2], boundaries[1::2]
        codes = RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(starts, text.bounds)
        )
        return cls(text, starts, ends, codes, encoded.dictionary)

    def listed(self, codes: RaggedArray) -> pa.Array:
        """Decode rows of dictionary codes into lists of words."""
        return pa.LargeListArray.from_arrays(
            codes.bounds, self.different.take(codes.values)
        )

    def spell(self, encodings: pa.Array, dtype: np.dtype) -> RaggedArray:
        """Encode each text by concatenating its words' `encodings`, given per distinct word."""
        encoded = RaggedArray.from_binary(encodings.take(self.codes.values), dtype)
        return RaggedArray(encoded.values, encoded.bounds[self.codes.bounds])


def lookup_vocabulary_indices(vocabulary: pa.Array, different: pa.Array) -> np.ndarray:
    """Return the vocabulary index of each distinct word in `different`, or -1 if it is missing.

    The hash table is built on the words and probed with the vocabulary, which may be much larger.
    """
    matches = pc.index_in(vocabulary, different).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(matches >= 0)
    indices = np.full(len(different), -1)
    indices[matches[matched_indices]] = matched_indices
    return indices


class WordCache:
    """Caches the per-word results of a batch function, up to `capacity` bytes of words.

    Frequent words tend to appear early, so a full cache evicts its newest entries.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable],
        result_type: pa.DataType,
        capacity: int = WORD_CACHE_BYTES,
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.binary())
        self._results = pa.array([], result_type)

    def __call__(self, different: pa.Array) -> pa.Array:
        while self._words.nbytes > self._capacity:
            retained = slice(len(self._words) * 7 // 8)
            self._words, self._results = self._words[retained], self._results[retained]
        different = different.cast(self._words.type)
        indices = lookup_vocabulary_indices(self._words, different)
        cache_misses = different.filter(indices < 0)
        results = pa.array(self._compute(cache_misses.to_pylist()), self._results.type)
        indices[indices < 0] = len(self._words) + np.arange(len(cache_misses))
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._results = pa.concat_arrays([self._results, results])
        return self._results.take(indices)
