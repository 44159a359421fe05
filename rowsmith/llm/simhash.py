"""SimHash near-duplicate detection using single-bit deletion signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one
segment differs by at most one bit. Each segment is therefore indexed once per bit with that bit as
a wildcard, an equi-join on these variants finds every candidate, and the full distance is then
verified. Using fewer, longer segments than the usual k + 1 produces far fewer false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rowsmith.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    slice_by_size,
    ranges,
    splitmix64,
)
from rowsmith.llm.batches import Columns, column, map_partition_batches, apply_text_udf
from rowsmith.llm.components import (
    connected_components,
    snapshot_by_row_count,
    reduce_to_star_forest,
)
from rowsmith.llm.locators import AppendOnlyParquetTable, exclude_by_locators
from rowsmith.llm.words import NOT_WHITESPACE, SPACE, lower_ascii
from rowsmith.operators.joins import join_aggregate, get_shuffle_partitions
from rowsmith.sources.scratch import snapshot_with_count

FINGERPRINT_BITS = 64
HASH_SEED = 42
BLOCK_SIZE = 4096
MEMBERS_PER_BATCH = 1 << 15
PAIRS_PER_BATCH = 1 << 18
# Below this many candidates per fingerprint, brute-force comparison is cheaper than sorting.
MIN_CANDIDATES_TO_SORT = 128


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, 64-bit `fingerprint` and `component_id` (its component's minimum id).

    All fingerprints within Hamming distance `max_distance` are connected, with no false negatives.
    Identical fingerprints are deduplicated first, so exact duplicates add no search cost.

    Null texts and texts without words have fingerprint zero and are matched like any other. Rows
    with null or duplicate ids are preserved; `component_id` is null only if every id in the
    component is null. Other columns are ignored, and empty input produces an empty result.
    """
    fingerprint = compute_simhash(column(text_column), shingle_words)
    hashed = docs.select(
        column(id_column).alias("id"), fingerprint.alias("fingerprint")
    )
    hashed, row_count = snapshot_with_count(hashed)
    fingerprints = snapshot_by_row_count(
        hashed.groupBy("fingerprint").agg(F.min("id").alias("least_id")), row_count
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance), row_count
    )
    fingerprints = fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    fingerprints = fingerprints.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    fingerprints = snapshot_by_row_count(fingerprints, row_count)
    component_ids = fingerprints.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    labelled = hashed.join(
        join_aggregate(fingerprints, component_ids, ["component"]), "fingerprint"
    )
    return labelled.select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one full row per near-duplicate group: lowest id, nulls last, first row on ties."""
    located = AppendOnlyParquetTable.holding(docs).read(docs.sparkSession)
    doc_id = F.col("record")[id_column]
    rank = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), "file", "row")
    ranked = located.select(
        rank.alias("rank"), F.col("record")[text_column].alias("text")
    )
    groups = group_near_duplicates(
        ranked, shingle_words, max_distance, id_column="rank"
    )
    return exclude_by_locators(
        located, groups.where("rank != component_id").select("rank.*")
    )


def compute_simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace and ASCII-lowercased. Shingles are space-joined and hashed
    with XXH64, and every occurrence counts. A text shorter than `shingle_words` is one shingle.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words), "bits bigint", text
    )["bits"]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) spanning the near-duplicate groups of distinct `fingerprint` values.

    The index stores blocks of fingerprints that share a segment value, not individual fingerprints.
    Each variant matches only two values, so the join stays small regardless of skew, and block
    pairs are distributed across tasks. Tasks emit a spanning forest instead of all matching pairs.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1}")
    num_segments = max_distance // 2 + 1
    blocks = _build_segment_blocks(fingerprints, num_segments, block_size)
    blocks = snapshot_by_row_count(blocks, num_segments * fingerprints.count())
    left = _wildcard_variants(blocks, bit=0).alias("left")
    right = _wildcard_variants(blocks, bit=1).alias("right")
    # Pair blocks with equal segment values only once, and skip self-pairs of singleton blocks.
    is_unique_pair = F.expr(
        "wildcard >= 0 OR left.block < right.block"
        " OR left.block = right.block AND size(left.members) > 1"
    )
    distance_lower_bound = F.expr(
        "bit_count(left.in_all & ~right.in_any | right.in_all & ~left.in_any)"
    )
    candidates = (
        left.join(right, ["wildcard", "variant"])
        .where(is_unique_pair & (distance_lower_bound <= max_distance))
        .select(
            F.col("left.members").alias("left"), F.col("right.members").alias("right")
        )
        .repartition(get_shuffle_partitions(blocks), F.xxhash64("left", "right"))
    )
    return map_partition_batches(
        candidates, partial(_verify_candidates, max_distance), "a bigint, b bigint"
    )


def _build_segment_blocks(
    fingerprints: DataFrame, num_segments: int, block_size: int
) -> DataFrame:
    """Group fingerprints by segment and value into blocks of up to roughly `block_size`."""
    boundaries = [
        FINGERPRINT_BITS * index // num_segments for index in range(num_segments + 1)
    ]
    segments = [
        F.struct(
            F.lit(low).alias("low"),
            F.lit(high).alias("high"),
            F.col("fingerprint").bitwiseAND(_bit_range_mask(low, high)).alias("value"),
        )
        for low, high in pairwise(boundaries)
    ]
    keys = ["low", "high", "value"]
    entries = fingerprints.select("fingerprint", F.inline(F.array(*segments)))
    block_counts = entries.groupBy(keys).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    block_id = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1)))
    return (
        join_aggregate(entries, block_counts.where("blocks > 1"), keys, "left")
        .hint("rebalance")
        .groupBy(*keys, block_id.alias("block"))
        .agg(
            F.sort_array(F.collect_list("fingerprint")).alias("members"),
            F.bit_and("fingerprint").alias("in_all"),
            F.bit_or("fingerprint").alias("in_any"),
        )
    )


def _wildcard_variants(blocks: DataFrame, bit: int) -> DataFrame:
    """Explode each block into a wildcard variant per position equal to `bit`, plus an exact one.

    The exact variant has a negative `wildcard` that identifies its segment.
    """
    wildcard = F.col("wildcard")
    wildcards = F.array_append(F.sequence("low", F.col("high") - 1), -F.col("high"))
    matches_bit = F.when(wildcard >= 0, F.getbit("value", wildcard) == bit).otherwise(
        True
    )
    masked_value = F.expr(
        "CASE WHEN wildcard >= 0 THEN value & ~shiftleft(1L, wildcard) ELSE value END"
    )
    variants = blocks.withColumn("wildcard", F.explode(wildcards)).where(matches_bit)
    return variants.withColumn("variant", masked_value)


def _bit_range_mask(low: int, high: int) -> int:
    """Return a mask of the bits in [`low`, `high`) as a signed 64-bit integer."""
    mask = (1 << high) - (1 << low)
    return mask - (1 << FINGERPRINT_BITS) if high == FINGERPRINT_BITS else mask


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        forest = np.empty((2, 0), np.int64)
        pending = []
        pending_size = 0
        for edges in _find_near_pairs(batch, max_distance):
            pending.append(edges)
            pending_size += edges.size
            if pending_size > forest.size + PAIRS_PER_BATCH:
                forest = reduce_to_star_forest(np.hstack([forest, *pending]))
                pending = []
                pending_size = 0
        yield dict(zip("ab", reduce_to_star_forest(np.hstack([forest, *pending]))))


def _find_near_pairs(
    block_pairs: pa.RecordBatch, max_distance: int
) -> Iterator[np.ndarray]:
    """Compare each row's left and right blocks in bounded batches, yielding the matching pairs."""
    sizes = sum(side.value_lengths().to_numpy() for side in block_pairs.columns)
    for row_slice in slice_by_size(sizes, MEMBERS_PER_BATCH):
        left, right = map(RaggedArray.from_lists, block_pairs[row_slice].columns)
        for values, starts, widths in find_candidate_ranges(left, right, max_distance):
            for member_slice in slice_by_size(widths, PAIRS_PER_BATCH):
                left_hashes = np.repeat(left.values[member_slice], widths[member_slice])
                right_hashes = values[
                    ranges(starts[member_slice], widths[member_slice])
                ]
                is_match = (
                    np.bitwise_count((left_hashes ^ right_hashes).view(np.uint64))
                    <= max_distance
                )
                yield np.stack([left_hashes[is_match], right_hashes[is_match]])


class CandidateRanges(NamedTuple):
    """The range of candidates in `values` to compare against each left fingerprint."""

    values: np.ndarray
    starts: np.ndarray
    widths: np.ndarray


def find_candidate_ranges(
    left: RaggedArray, right: RaggedArray, max_distance: int
) -> list[CandidateRanges]:
    """Return candidate ranges covering every near-duplicate in the same row's right block.

    In a very large corpus, blocks contain many unrelated fingerprints. To prune them, the bits are
    split into `max_distance + 1` interleaved bands, and only fingerprints that match on a full band
    are compared, which near-duplicates always do. Falls back to brute force for blocks that are
    small, or so similar that most bands match.
    """
    row_indices = left.owners()
    num_bands = max_distance + 1
    all_pairs = CandidateRanges(
        right.values, right.bounds[row_indices], right.lengths[row_indices]
    )
    if all_pairs.widths.mean() < MIN_CANDIDATES_TO_SORT:
        return [all_pairs]
    masks = [
        sum(1 << bit for bit in range(band, FINGERPRINT_BITS, num_bands))
        for band in range(num_bands)
    ]
    band_matches = [_match_on_mask(left, right, np.uint64(mask)) for mask in masks]
    return min(
        [all_pairs],
        band_matches,
        key=lambda plan: sum(part.widths.sum() for part in plan),
    )


def _match_on_mask(
    left: RaggedArray, right: RaggedArray, mask: np.uint64
) -> CandidateRanges:
    """Match left and right fingerprints within each row on the bits in `mask`."""
    left_keys, right_keys = (
        splitmix64(side.owners()) ^ (side.values.view(np.uint64) & mask)
        for side in (left, right)
    )
    order = np.argsort(right_keys)
    starts, ends = (
        np.searchsorted(right_keys[order], left_keys, side)
        for side in ("left", "right")
    )
    return CandidateRanges(right.values[order], starts, ends - starts)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    text = RaggedArray.from_binary(lower_ascii(texts)).ending_in(SPACE)
    in_word = NOT_WHITESPACE.take(text.values)
    normalised = text.with_values(np.where(in_word, text.values, SPACE))
    normalised = normalised.where(in_word | np.roll(in_word, 1))
    # Every word is now followed by exactly one space, so each shingle is a contiguous slice.
    word_starts = np.append(0, np.flatnonzero(normalised.values == SPACE) + 1)
    word_offsets = np.searchsorted(word_starts, normalised.bounds)
    word_counts = np.diff(word_offsets)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = ranges(word_offsets[:-1], shingle_counts)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(widths, shingle_counts)] - 1
    data = normalised.values.tobytes()
    hashes = [
        xxh64_intdigest(data[start:end], HASH_SEED)
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    shingles = RaggedArray(
        np.array(hashes, np.uint64).view(np.int64), lengths_to_offsets(shingle_counts)
    )
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(FINGERPRINT_BITS):
        fingerprints |= (
            2 * shingles.sums(shingles.values >> bit & 1) > shingle_counts
        ).astype(np.int64) << bit
    return {"bits": fingerprints}
