"""Test that batch byte-pair encoding produces the same token ids as the reference tokenizer."""

import json
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rowsmith.llm.byte_pairs import LETTERS, PUNCTUATION, PlainWordEncoder
from rowsmith.llm.subwords import TextEncoder
from rowsmith.llm.tables import WORD_TOKENIZER, vocabulary_path
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text


@pytest.fixture
def definition():
    return json.loads(Path(vocabulary_path(WORD_TOKENIZER)).read_bytes())


def encode_with_reference(definition, texts):
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_plain_word_encoder_matches_reference_tokenizer(definition):
    rng = Random(0)
    words = [token.removesuffix("</w>") for token in definition["model"]["vocab"]]
    for letters in ("a", "ha", "etaoinETé", LETTERS) * 2_000:
        suffix = rng.choice(["", "", *PUNCTUATION])
        words.append("".join(rng.choices(letters, k=rng.randint(1, 40))) + suffix)
    plain_words = pa.array(words).filter(PlainWordEncoder.accepts(pa.array(words)))
    ids = PlainWordEncoder(definition["model"]).encode(plain_words)
    assert len(plain_words) > 50_000
    assert ids.to_lists().to_pylist() == encode_with_reference(
        definition, plain_words.to_pylist()
    )


def test_plain_word_encoder_rejects_unsupported_words():
    words = [
        word.encode() for word in (".", "a..", "it's", "a1", "İ", "e\u0301", "a" * 65)
    ]
    # The byte literals are deliberately invalid UTF-8.
    assert not PlainWordEncoder.accepts(pa.array([*words, b"caf\xe9", b"a\xc3"])).any()


@pytest.mark.parametrize("keeps_case", [False, True])
def test_text_encoder_matches_reference_with_and_without_normalizer(
    definition, keeps_case
):
    if keeps_case:
        definition["normalizer"] = None
    encoder = TextEncoder(json.dumps(definition).encode())
    for texts in (
        [""],
        ["Plain"],
        ["1+1"],
        [*filter(None, EDGE_CASE_TEXTS), generate_text(500, 1).title()],
    ):
        ids = encoder.encode(pa.array(texts).cast(pa.binary()))
        assert ids.to_lists().to_pylist() == encode_with_reference(definition, texts)
