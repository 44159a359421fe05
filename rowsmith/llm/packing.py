"""Sequence packing that groups similar documents into the same training sequence.

Each document's hashed bag of tokens is projected to a few dimensions, and the corpus is sorted by
that point's position on a Hilbert curve. The sorted documents' tokens are concatenated and split
at every multiple of the sequence length. Only the last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rowsmith.llm.arrays import RaggedArray, SparseVectors, splitmix64, sigmoid
from rowsmith.llm.batches import (
    WORD_CHUNK_BYTES,
    Columns,
    split_batches,
    column,
    map_partition_batches,
    apply_text_udf,
)
from rowsmith.llm.hilbert import hilbert_keys
from rowsmith.llm.subwords import TextEncoder
from rowsmith.llm.vocabularies import BroadcastVocabulary
from rowsmith.operators.slicing import (
    MAX_TASKS,
    SAMPLES_PER_SLICE,
    SLICE_COLUMN,
    RangeBounds,
    array_literal,
    sample_range_bounds,
    choose_task_count,
)
from rowsmith.sources.scratch import snapshot

TOKENS_PER_TASK = 8_000_000
OUTPUT_ID_DTYPE = np.dtype("<u4")

_SORT_COLUMNS = ("curve_key", "id", "place")


@dataclass(frozen=True)
class HilbertProjection:
    """Maps documents to a Hilbert curve: hashes tokens to `buckets`, projects to `dimensions`."""

    dimensions: int = 6
    buckets: int = 4096
    seed: int = 0

    def keys(self, ids: RaggedArray) -> np.ndarray:
        """Return the Hilbert key for each row of token ids."""
        token_buckets = splitmix64(np.arange(int(ids.values.max()) + 1)) % self.buckets
        hashed = ids.with_values(token_buckets.astype(np.uint32).take(ids.values))
        directions = np.random.default_rng(self.seed).normal(
            size=(self.dimensions, self.buckets)
        )
        points = SparseVectors.from_features(hashed, self.buckets).project(directions)
        # Projections of a unit vector are standard normal; the sigmoid makes them roughly uniform.
        bits = min(63 // self.dimensions, 32)
        return hilbert_keys(sigmoid(1.7 * points) * ((1 << bits) - 1), bits)


def pack_along_curve(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    curve: HilbertProjection = HilbertProjection(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece of a document in a sequence.

    Each text is tokenised in full and followed by `end_id`. A piece has the document's id,
    `start` (token offset within the document), `length`, `ids` (little-endian unsigned 32-bit),
    `doc_tokens`, `sequence_id` (dense from 0), `offset` in that sequence, and `curve_key`.

    Texts are tokenised once and their token ids shuffled once. Ties on the key are broken by id,
    nulls first, so large duplicate groups are spread across tasks and the result is independent
    of partitioning.

    A null or empty text yields only `end_id`. Rows with a null or duplicate id are each packed.
    Other columns are ignored, and an empty input returns no rows.
    """
    encoder = BroadcastVocabulary.load(tokenizer_path, TextEncoder)
    if not 0 <= end_id < encoder.get().size:
        raise ValueError(f"the vocabulary has no id {end_id}")
    fields = apply_text_udf(
        partial(_tokenise, encoder, end_id, curve),
        "curve_key bigint, tokens bigint, ids binary",
        column(text_column),
        chunk_bytes=WORD_CHUNK_BYTES,
    )
    tokenised = docs.select(
        column(id_column).alias("id"), fields.alias("fields")
    ).select("id", "fields.*", F.monotonically_increasing_id().alias("place"))
    schema = (
        f"id {tokenised.schema['id'].dataType.simpleString()}, start bigint, length bigint, "
        "ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, curve_key bigint"
    )
    split_fn = partial(_split_into_pieces, encoder.get().dtype, sequence_length)
    return map_partition_batches(
        _range_partition_by_curve(tokenised), split_fn, schema
    ).withColumnRenamed("id", id_column)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per sequence: `sequence_id`, `n_tokens`, `offsets`, `ids`.

    The ids are padded to the sequence length, unless `n_tokens` is already a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padding = F.lit(np.array(pad_id, OUTPUT_ID_DTYPE).tobytes())
    length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    padded = F.rpad(ids, (length * OUTPUT_ID_DTYPE.itemsize).cast("int"), padding)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def _tokenise(
    encoder: BroadcastVocabulary[TextEncoder],
    end_id: int,
    curve: HilbertProjection,
    texts: pa.Array,
) -> Columns:
    ids = encoder.get().encode(texts).ending_in(end_id)
    return {"curve_key": curve.keys(ids), "tokens": ids.lengths, "ids": ids.to_binary()}


def _range_partition_by_curve(tokenised: DataFrame) -> DataFrame:
    """Range-partition and sort by curve key, adding each range's offset as `tokens_before`."""
    totals = Observation()
    metrics = [F.count("*").alias("rows"), F.sum("tokens").alias("tokens")]
    snapshot_df = snapshot(tokenised.observe(totals, *metrics))
    bounds = _sample_token_weighted_bounds(
        snapshot_df, totals.get["rows"], totals.get["tokens"] or 0
    )
    token_counts = dict(
        bounds.label(snapshot_df).groupBy(SLICE_COLUMN).sum("tokens").collect()
    )
    offsets = list(
        accumulate(
            (token_counts.get(index, 0) for index in range(bounds.slices)), initial=0
        )
    )
    sorted_df = bounds.spread(snapshot_df).sortWithinPartitions(*_SORT_COLUMNS)
    return sorted_df.withColumn(
        "tokens_before", F.get(array_literal(offsets), F.col(SLICE_COLUMN))
    )


def _sample_token_weighted_bounds(
    df: DataFrame, num_rows: int, num_tokens: int
) -> RangeBounds:
    """Sample range bounds weighted by token count, since long documents cluster on the curve."""
    min_partitions = min(ceil(num_tokens / TOKENS_PER_TASK), MAX_TASKS)
    num_partitions = max(min_partitions, choose_task_count(df.sparkSession, num_rows))
    num_samples = num_partitions * SAMPLES_PER_SLICE
    stride = num_tokens // num_samples + 1
    repeats = F.expr(f"int((tokens + pmod(xxhash64(place), {stride})) div {stride})")
    sampled = df.select(*_SORT_COLUMNS, F.explode(F.array_repeat(F.lit(0), repeats)))
    return sample_range_bounds(sampled, _SORT_COLUMNS, num_samples, num_partitions)


def _split_into_pieces(
    dtype: np.dtype, sequence_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Split one partition's tokens at document and sequence boundaries."""
    tokens_processed = 0
    for chunk in split_batches(batches, "ids"):
        documents = RaggedArray.from_binary(chunk["ids"], dtype)
        global_offset = chunk["tokens_before"][0].as_py() + tokens_processed
        sequence_bounds = np.arange(
            -global_offset % sequence_length, len(documents.values), sequence_length
        )
        pieces = RaggedArray(
            documents.values.astype(OUTPUT_ID_DTYPE),
            np.union1d(documents.bounds, sequence_bounds),
        )
        starts = pieces.bounds[:-1]
        doc_indices = np.searchsorted(documents.bounds, starts, side="right") - 1
        yield {
            "id": chunk["id"].take(doc_indices),
            "start": starts - documents.bounds[doc_indices],
            "length": pieces.lengths,
            "ids": pieces.to_binary(),
            "doc_tokens": documents.lengths[doc_indices],
            "sequence_id": (global_offset + starts) // sequence_length,
            "offset": (global_offset + starts) % sequence_length,
            "curve_key": chunk["curve_key"].take(doc_indices),
        }
        tokens_processed += len(documents.values)
