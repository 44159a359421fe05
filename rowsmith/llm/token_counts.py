"""Byte-pair encoding (BPE) token counts, computed without materialising the token sequence."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rowsmith.llm.batches import (
    WORD_CHUNK_BYTES,
    Columns,
    select_id_and_fields,
    column,
    apply_text_udf,
)
from rowsmith.llm.pieces import SPACE_MARK, PieceVocabulary
from rowsmith.llm.vocabularies import BroadcastVocabulary
from rowsmith.llm.words import WordCache


def count_tokens(
    docs: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_bytes` (UTF-8) and `n_tokens` in a single scan with no shuffle.

    `model_path` points to a SentencePiece BPE model. Counts match SentencePiece's encoding of the
    full text, excluding BOS and EOS tokens. Strings such as `<s>` are treated as ordinary text.

    Null or empty texts have zero bytes and tokens. Returns one row per input row, including those
    with null or duplicate ids. Other columns are ignored, and empty input produces an empty result.
    """
    count_fn = partial(
        _count_batch_tokens, BroadcastVocabulary.load(model_path, TokenCounter)
    )
    schema = "n_bytes bigint, n_tokens bigint"
    counts = apply_text_udf(
        count_fn, schema, column(text_column), chunk_bytes=WORD_CHUNK_BYTES
    )
    return select_id_and_fields(docs, id_column, counts)


def _count_batch_tokens(
    counter: BroadcastVocabulary[TokenCounter], texts: pa.Array
) -> Columns:
    return {"n_bytes": pc.binary_length(texts), "n_tokens": counter.get().count(texts)}


class TokenCounter:
    """Runs BPE merges once per distinct segment and sums the token counts for each text."""

    def __init__(self, model: bytes) -> None:
        self._vocabulary = PieceVocabulary(model)
        scores = self._vocabulary.scores
        if (scores % 1).any():
            raise ValueError(
                "the model's scores are not merge ranks, so it is no byte-pair model"
            )
        self._ranks = {
            piece: -int(scores[piece_id])
            for piece, piece_id in self._vocabulary.text_ids.items()
        }
        self._counts = WordCache(partial(map, self._count_segment), pa.int32())

    def count(self, texts: pa.Array) -> np.ndarray:
        # SentencePiece treats a literal space marker in the input as a space.
        segments = self._vocabulary.segment(
            pc.replace_substring(texts, SPACE_MARK, " ")
        )
        counts = self._counts(segments.different).to_numpy()
        return segments.codes.sums(counts[segments.codes.values])

    def _count_segment(self, segment: bytes) -> int:
        characters = list(segment.decode(errors="replace"))
        # Byte fallback: out-of-vocabulary characters become one symbol per byte and never merge.
        unknown = [
            character for character in characters if character not in self._ranks
        ]
        num_symbols = len(characters) - len(unknown) + len("".join(unknown).encode())
        return num_symbols - count_merges(characters, self._ranks)


def count_merges(symbols: list[str], ranks: Mapping[str, int]) -> int:
    """Apply all BPE merges, lowest rank first and leftmost on ties, and return the merge count.

    `symbols` is treated as a doubly linked list and modified in place. The heap uses lazy
    deletion: pairs invalidated by an earlier merge are skipped when popped.
    """
    size = len(symbols)
    pairs = enumerate(map(add, symbols, symbols[1:]))
    heap = [(ranks[pair], left, pair) for left, pair in pairs if pair in ranks]
    heapify(heap)
    prev_links = list(range(-1, size))
    next_links = list(range(1, size + 1))
    num_merges = 0
    while heap:
        _, left, merged = heappop(heap)
        right = next_links[left]
        if right == size or symbols[left] + symbols[right] != merged:
            continue
        num_merges += 1
        symbols[left] = merged
        prev_index = prev_links[left]
        next_index = next_links[right]
        next_links[left], prev_links[next_index], next_links[right] = (
            next_index,
            left,
            size,
        )
        if prev_index >= 0 and (pair := symbols[prev_index] + merged) in ranks:
            heappush(heap, (ranks[pair], prev_index, pair))
        if next_index < size and (pair := merged + symbols[next_index]) in ranks:
            heappush(heap, (ranks[pair], left, pair))
    return num_merges
