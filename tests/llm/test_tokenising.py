"""Token counts match the reference tokenizer, and sampled encodings are lossless and correctly distributed."""

from collections import Counter
from math import exp
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rowsmith.llm import queries
from rowsmith.llm.arrays import splitmix64
from rowsmith.llm.piece_sampling import PieceCodec, decode_pieces, encode_sampled
from rowsmith.llm.subwords import TextEncoder
from rowsmith.llm.tables import PIECE_MODEL, WORD_TOKENIZER, vocabulary_path
from rowsmith.llm.token_counts import TokenCounter, count_merges, count_tokens
from rowsmith.llm.words import WordCache
from tests.helpers import make_df, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    make_documents,
    generate_text,
    read_documents,
)

MODEL_PATH = vocabulary_path(PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
FRAGMENTS = [" ", "  ", "\n", "\r", "▁", "the", "aa", "==", ");", "'s", "\x01", "<s>"]
TEXTS = st.lists(st.text(max_size=4) | st.sampled_from(FRAGMENTS)).map("".join)
BATCHES = st.lists(TEXTS, min_size=1, max_size=5)
property_test_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def make_binary_array(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(Path(MODEL_PATH).read_bytes())


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(Path(MODEL_PATH).read_bytes())


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    path = vocabulary_path(request.param)
    return TextEncoder(Path(path).read_bytes()), Tokenizer.from_file(path)


@pytest.mark.parametrize(
    "text, ranks, merges",
    [
        ("", {}, 0),
        ("abcd", {"bc": 0, "ab": 1, "cd": 2}, 1),
        ("abcd", {"bc": 2, "ab": 1, "cd": 0, "abcd": 9}, 3),
        ("aaab", {"aa": 0, "ab": 1}, 2),
    ],
)
def test_merges_lowest_rank_first_and_leftmost_on_ties(text, ranks, merges):
    assert count_merges(list(text), ranks) == merges


@property_test_settings
@given(texts=BATCHES)
def test_token_counts_match_reference_tokenizer(counter, texts):
    assert counter.count(make_binary_array(texts)).tolist() == [
        len(REFERENCE_TOKENIZER.encode(text)) for text in texts
    ]


@property_test_settings
@given(texts=BATCHES)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(make_binary_array(texts)).to_lists().to_pylist() == expected


@property_test_settings
@given(texts=BATCHES)
def test_sampled_encoding_round_trips(codec, texts):
    ids = codec.sample(make_binary_array(texts), np.arange(len(texts)), alpha=0.1)
    assert codec.decode(ids).to_pylist() == make_binary_array(texts).to_pylist()
    assert [
        REFERENCE_TOKENIZER.decode(row) for row in ids.to_lists().to_pylist()
    ] == texts


def test_counts_tokens_in_edge_case_texts(spark):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = [
        (doc_id, len(text.encode()), len(REFERENCE_TOKENIZER.encode(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        sorted(
            collect_tuples(
                count_tokens(make_documents(spark, EDGE_CASE_TEXTS), MODEL_PATH)
            )
        )
        == expected
    )


def test_counts_tokens_in_stored_corpus(spark, small_dir):
    docs = read_documents(small_dir)
    rows = queries.token_counts(spark, small_dir).collect()
    expected = {
        doc_id: len(REFERENCE_TOKENIZER.encode(doc["text"]))
        for doc_id, doc in docs.items()
    }
    assert {row.doc_id: row.n_tokens for row in rows} == expected
    assert all(row.over_limit == (row.n_tokens > 4096) for row in rows)


def test_full_cache_evicts_newest_words_and_returns_correct_values():
    def parse(words):
        cache_misses.extend(map(int, words))
        return map(int, words)

    cache_misses = []
    words = make_binary_array([f"{number:02d}" for number in range(12)])
    cache = WordCache(parse, pa.int32(), capacity=words[:7].nbytes)
    assert cache(words).to_pylist() == cache(words).to_pylist() == list(range(12))
    assert cache_misses == [*range(12), *range(7, 12)]


@pytest.mark.parametrize("alpha", [0, 0.2])
def test_samples_follow_exact_distribution_over_segmentations(codec, alpha):
    def iter_segmentations(text):
        if not text:
            yield ()
        for size in range(1, len(text) + 1):
            if text[:size] in piece_to_id:
                yield from (
                    (piece_to_id[text[:size]], *rest)
                    for rest in iter_segmentations(text[size:])
                )

    piece_to_id = codec.vocabulary.text_ids
    log_weights = codec.log_weights(alpha)
    n_samples = 60_000
    weights = {
        path: exp(log_weights[list(path)].sum())
        for path in iter_segmentations(" then it")
    }
    sampled = codec.sample(
        make_binary_array(["then it"] * n_samples),
        splitmix64(np.arange(n_samples)).view(int),
        alpha,
    )
    counts = Counter(map(tuple, sampled.to_lists().to_pylist()))
    assert set(counts) <= set(weights) and len(weights) > 30
    assert (
        sum(
            abs(counts[path] / n_samples - weights[path] / sum(weights.values()))
            for path in weights
        )
        < 0.04
    )


def test_sampling_depends_on_seed_and_doc_id_but_not_other_rows(spark):
    def sample(docs, seed):
        return [
            tuple(row.piece_ids)
            for row in collect_sorted_by_doc_id(
                encode_sampled(docs, MODEL_PATH, seed=seed)
            )
        ]

    docs = make_documents(spark, [generate_text(80, 1)] * 4)
    baseline = sample(docs, seed=1)
    assert sample(docs.repartition(3).where("doc_id > 0"), seed=1) == baseline[1:]
    assert len({*baseline, *sample(docs, seed=2)}) == 8


def test_edge_case_texts_round_trip_through_spark(spark):
    encoded = encode_sampled(make_documents(spark, EDGE_CASE_TEXTS), MODEL_PATH).where(
        "lossless"
    )
    assert [
        row.text for row in collect_sorted_by_doc_id(decode_pieces(encoded, MODEL_PATH))
    ] == ["", *EDGE_CASE_TEXTS[1:]]


def test_decoding_handles_nulls_control_ids_and_invalid_utf8(spark):
    word_id, invalid_byte_id = REFERENCE_TOKENIZER.piece_to_id(["▁the", "<0xFF>"])
    id_lists = [None, [], [1, word_id, None, 2], [invalid_byte_id]]
    encoded = make_df(spark, "doc_id int, piece_ids array<bigint>", enumerate(id_lists))
    decoded = collect_sorted_by_doc_id(decode_pieces(encoded, MODEL_PATH))
    assert [row.text for row in decoded] == [None, "", "the", "\ufffd"]


def test_stored_corpus_decodes_with_reference_tokenizer(spark, small_dir):
    rows = queries.sampled_pieces(spark, small_dir).collect()
    texts = {doc_id: doc["text"] for doc_id, doc in read_documents(small_dir).items()}
    assert {
        row.doc_id: REFERENCE_TOKENIZER.decode(row.piece_ids) for row in rows
    } == texts
    assert all(row.lossless and row.n_pieces == len(row.piece_ids) for row in rows)
