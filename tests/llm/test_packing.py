"""Packing includes every token exactly once, fills each sequence, and groups similar documents."""

import zlib
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowsmith.llm.hilbert import hilbert_keys
from rowsmith.llm.packing import assemble_sequences, pack_along_curve
from rowsmith.llm.queries import packed_pieces
from rowsmith.llm.tables import WORD_TOKENIZER, vocabulary_path
from tests.helpers import collect_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_documents,
)

TOKENIZER_PATH = vocabulary_path(WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def encode_text(text):
    return np.array(
        [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1],
        "<u4",
    )


def collect_in_sequence_order(pieces):
    return sorted(pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset))


def assert_valid_packing(pieces, texts, sequence_length):
    """Assert that the pieces fill consecutive sequences without gaps and contain each text's token IDs in order."""
    expected = {doc_id: encode_text(text) for doc_id, text in texts.items()}
    packed_counts, position = defaultdict(int), 0
    for piece in collect_in_sequence_order(pieces):
        ids = expected[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert 0 < piece.length <= sequence_length - piece.offset
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
        position += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_stored_corpus(spark, small_dir):
    texts = {doc_id: doc["text"] for doc_id, doc in read_documents(small_dir).items()}
    assert_valid_packing(packed_pieces(spark, small_dir), texts, 2048)


def test_edge_case_packing_is_independent_of_partitioning(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS * 2)
    pieces = pack_along_curve(docs, TOKENIZER_PATH, end_id=1, sequence_length=7)
    assert_valid_packing(
        pieces.withColumn("ids_crc32", F.crc32("ids")),
        dict(enumerate(EDGE_CASE_TEXTS * 2)),
        7,
    )
    assert collect_multiset(
        pack_along_curve(docs.repartition(3), TOKENIZER_PATH, 1, 7)
    ) == collect_multiset(pieces)


def test_same_topic_documents_are_packed_together(spark):
    topics = ["cat dog bird fish", "one two three four", "red green blue pink"]
    texts = [
        generate_text(200, doc_id, [f"{word} " for word in topics[doc_id % 3].split()])
        for doc_id in range(90)
    ]
    pieces = collect_in_sequence_order(
        pack_along_curve(make_documents(spark, texts), TOKENIZER_PATH, 1).where(
            "start = 0"
        )
    )
    assert (
        sum(left.doc_id % 3 != right.doc_id % 3 for left, right in pairwise(pieces))
        <= 6
    )


def test_large_duplicate_group_does_not_skew_partitions(spark):
    pieces = pack_along_curve(
        make_documents(spark, ["same"] * 4_000), TOKENIZER_PATH, 1
    )
    assert max(collect_multiset(pieces.select(F.spark_partition_id())).values()) < 1_400


def test_long_duplicate_documents_do_not_skew_partitions(spark):
    texts = [*["cat " * 5_000] * 40, *(generate_text(5, seed) for seed in range(1_000))]
    pieces = pack_along_curve(make_documents(spark, texts), TOKENIZER_PATH, 1)
    tokens_per_partition = [
        total
        for _, total in pieces.groupBy(F.spark_partition_id()).sum("length").collect()
    ]
    assert max(tokens_per_partition) < 0.4 * sum(tokens_per_partition)


@pytest.mark.parametrize("words, padding", [(9, 0), (10, 5)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, words, padding):
    pieces = pack_along_curve(
        make_documents(spark, ["cat " * words]), TOKENIZER_PATH, 1, sequence_length=8
    )
    sequences = assemble_sequences(pieces, pad_id=7, sequence_length=8).orderBy(
        "sequence_id"
    )
    ids = np.frombuffer(b"".join(row.ids for row in sequences.collect()), "<u4")
    assert ids.tolist() == [*encode_text("cat " * words), *[7] * padding]
