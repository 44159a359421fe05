"""Sampled SentencePiece encoding for subword regularisation (Kudo 2018), and decoding.

Uses forward-filtering backward-sampling over the lattice of a text's segmentations. The forward
pass sums the path weights to each position, and the backward pass samples one piece at a time from
the end. Each path is sampled with probability proportional to the product of its piece weights.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.arrays import RaggedArray, lengths_to_offsets, ranges, splitmix64
from rowsmith.llm.batches import (
    Columns,
    select_id_and_fields,
    column,
    apply_text_udf,
    ship_library,
)
from rowsmith.llm.pieces import PieceVocabulary
from rowsmith.llm.vocabularies import BroadcastVocabulary

# Low enough that byte fallback is only used for characters with no piece in the vocabulary.
BYTE_LOG_WEIGHT = -1000.0


def encode_sampled(
    docs: DataFrame,
    model_path: str,
    alpha: float = 0.5,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample an encoding for each row, returning its id, `piece_ids`, `n_pieces` and `lossless`.

    A piece's weight is its probability to the power `alpha`: 0 samples segmentations uniformly,
    and a large value picks the most likely one. Sampling depends only on `seed` and the row's id
    and text, so it is deterministic across retries and repartitioning; use a new seed per epoch.
    `lossless` is the result of a round-trip decoding check. Runs in one scan with no shuffle.

    A null or empty text has no pieces. Duplicate rows get identical results, and a null id is
    seeded like any other. Other columns are ignored, and an empty input returns no rows.
    """
    encode = partial(_encode, BroadcastVocabulary.load(model_path, PieceCodec), alpha)
    row_seed = F.xxhash64(F.lit(seed), column(id_column).cast("string"))
    schema = "piece_ids array<int>, n_pieces bigint, lossless boolean"
    return select_id_and_fields(
        docs, id_column, apply_text_udf(encode, schema, column(text_column), row_seed)
    )


def decode_pieces(
    encoded: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    ids_column: str = "piece_ids",
) -> DataFrame:
    """Decode each row's piece ids, returning its id and `text`.

    A null list decodes to null. Null ids and control ids are skipped, invalid UTF-8 bytes become
    U+FFFD, and an out-of-vocabulary id raises an error.
    """
    ship_library(encoded.sparkSession)
    codec = BroadcastVocabulary.load(model_path, PieceCodec)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        decoded_bytes = (
            codec.get()
            .decode(RaggedArray.from_lists(id_lists.fill_null([])))
            .to_pylist()
        )
        return pa.array(
            [text.decode(errors="replace") for text in decoded_bytes], pa.string()
        )

    ids = column(ids_column).cast("array<int>")
    text = F.when(ids.isNotNull(), decode(F.array_compact(ids)))
    return encoded.select(column(id_column), text.alias("text"))


def _encode(
    shared: BroadcastVocabulary[PieceCodec],
    alpha: float,
    texts: pa.Array,
    seeds: pa.Array,
) -> Columns:
    codec = shared.get()
    ids = codec.sample(texts, seeds.to_numpy(), alpha)
    lossless = pc.equal(codec.decode(ids), texts.cast(pa.large_binary()))
    return {"piece_ids": ids.to_lists(), "n_pieces": ids.lengths, "lossless": lossless}


@dataclass(frozen=True)
class Lattice:
    """A segmentation lattice for a batch of segments, with pieces as edges between positions.

    There is a node for the position after each byte. Nodes are ordered by depth (distance from
    the segment start), and `levels` holds the first node at each depth. `edges` has one row per
    node listing the pieces that end there, longest first. `sources` holds each edge's source
    node, or -1 for the segment start. `finals` holds each segment's last node.
    """

    edges: RaggedArray
    sources: np.ndarray
    levels: np.ndarray
    finals: np.ndarray

    def filter_forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each edge's probability, conditional on the path reaching its target node."""
        bounds = self.edges.bounds
        edge_scores = log_weights[self.edges.values]
        # The extra entry at index -1 is a sentinel for the start of every segment.
        node_scores = np.zeros(len(self.edges) + 1)
        for low, high in pairwise(self.levels.tolist()):
            level = slice(bounds[low], bounds[high])
            offsets = bounds[low:high] - bounds[low]
            edge_scores[level] += node_scores[self.sources[level]]
            node_scores[low:high] = np.logaddexp.reduceat(edge_scores[level], offsets)
        return np.exp(edge_scores - np.repeat(node_scores[:-1], self.edges.lengths))


class PieceCodec:
    """Samples and decodes encodings in batches. Duplicate segments share one lattice."""

    def __init__(self, model: bytes) -> None:
        self.vocabulary = vocabulary = PieceVocabulary(model)
        piece_bytes = [b""] * len(vocabulary.scores)
        for value, piece_id in enumerate(vocabulary.byte_ids):
            piece_bytes[piece_id] = bytes([value])
        for text, piece_id in vocabulary.text_ids.items():
            piece_bytes[piece_id] = text.encode()
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self._sizes = RaggedArray.from_binary(self._spellings).lengths

    def log_weights(self, alpha: float) -> np.ndarray:
        """Return log weights indexed by piece id.

        BPE models only store ranks, which are converted to probabilities using Zipf's law.
        """
        log_probs = self.vocabulary.scores
        if not (log_probs % 1).any():
            zipf_weights = 1 / np.arange(1, len(log_probs) + 1)
            log_probs = np.log(
                zipf_weights
                / zipf_weights[list(self.vocabulary.text_ids.values())].sum()
            )
        weights = alpha * log_probs
        weights[self.vocabulary.byte_ids] = weights.min() + BYTE_LOG_WEIGHT
        return weights

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> RaggedArray:
        """Sample piece ids for each text in one backward pass, vectorised across segments."""
        segments = self.vocabulary.segment(texts)
        lattice = self._lattice(RaggedArray.from_binary(segments.different))
        probs = lattice.filter_forward(self.log_weights(alpha))
        # Each node's last edge absorbs any probability mass lost to rounding.
        probs[lattice.edges.bounds[1:] - 1] = np.inf
        # Each random draw is a hash of the row's seed and the position within the row.
        keys = np.repeat(seeds - segments.text.bounds[:-1], segments.codes.lengths)
        nodes = lattice.finals[segments.codes.values]
        positions = segments.ends - 1
        piece_by_end = np.full(len(segments.text.values), -1, np.int32)
        while len(nodes):
            draws = (splitmix64(keys + positions) >> 11) * 2.0**-53
            edges = _sample_edges(lattice.edges.bounds[nodes], draws, probs)
            piece_by_end[positions] = pieces = lattice.edges.values[edges]
            nodes = lattice.sources[edges]
            active = np.flatnonzero(nodes >= 0)
            nodes = nodes[active]
            keys = keys[active]
            positions = (positions - self._sizes[pieces])[active]
        return segments.text.with_values(piece_by_end).where(piece_by_end >= 0)

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row to bytes, stripping the leading space added during encoding."""
        pieces = RaggedArray.from_binary(self._spellings.take(ids.values))
        texts = RaggedArray(pieces.values, pieces.bounds[ids.bounds]).to_binary()
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)

    @cached_property
    def _suffix_trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Trie of reversed pieces: transitions by state and byte (0: none), piece ids by state."""
        piece_bytes = self._spellings.to_pylist()
        # A text piece takes precedence over a byte piece with the same bytes.
        candidate_ids = [*self.vocabulary.byte_ids, *self.vocabulary.text_ids.values()]
        ids = {piece_bytes[piece_id]: piece_id for piece_id in candidate_ids}
        suffixes = sorted(
            {text[start:] for text in ids for start in range(len(text) + 1)}
        )
        states = {suffix: state for state, suffix in enumerate(suffixes)}
        transitions = np.zeros(len(states) * 256, np.min_scalar_type(len(states)))
        transitions[[states[text[1:]] * 256 + text[0] for text in suffixes[1:]]] = (
            range(1, len(states))
        )
        return transitions, np.array(
            [ids.get(suffix, -1) for suffix in suffixes], np.int32
        )

    def _lattice(self, segments: RaggedArray) -> Lattice:
        transitions, piece_by_state = self._suffix_trie
        depths = ranges(np.ones(len(segments), np.int64), segments.lengths)
        node_to_pos = np.argsort(depths, kind="stable")
        depths = depths[node_to_pos]
        pos_to_node = np.empty_like(node_to_pos)
        pos_to_node[node_to_pos] = nodes = np.arange(len(node_to_pos))
        targets = [nodes[:0]]
        pieces = [piece_by_state[:0]]
        states, size = np.zeros_like(nodes), 0
        while len(nodes):
            states = transitions[
                states * 256 + segments.values[node_to_pos[nodes] - size]
            ].astype(np.intp)
            size += 1
            matched = np.flatnonzero(piece_by_state[states] >= 0)
            targets.append(nodes[matched])
            pieces.append(piece_by_state[states[matched]])
            active = np.flatnonzero((states > 0) & (depths[nodes] > size))
            nodes, states = nodes[active], states[active]
        targets = np.concatenate(targets[::-1])
        pieces = np.concatenate(pieces[::-1])
        order = np.argsort(targets, kind="stable")
        targets, pieces = targets[order], pieces[order]
        sizes = self._sizes[pieces]
        return Lattice(
            edges=RaggedArray(pieces, lengths_to_offsets(np.bincount(targets))),
            sources=np.where(
                depths[targets] > sizes, pos_to_node[node_to_pos[targets] - sizes], -1
            ),
            levels=lengths_to_offsets(np.bincount(depths)[1:]),
            finals=pos_to_node[segments.bounds[1:] - 1],
        )


def _sample_edges(
    edges: np.ndarray, draws: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Sample by inverse CDF, starting at each node's first edge. Mutates `edges` and `draws`."""
    active = np.flatnonzero(draws >= probs[edges])
    while len(active):
        draws[active] -= probs[edges[active]]
        edges[active] += 1
        active = active[draws[active] >= probs[edges[active]]]
    return edges
