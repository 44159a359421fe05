"""Subword encoders that wrap public tokenizer libraries and encode each distinct word once."""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rowsmith.llm.arrays import RaggedArray
from rowsmith.llm.byte_pairs import LETTERS, PUNCTUATION, PlainWordEncoder
from rowsmith.llm.words import WordCache, WordBatch

WORDS_PER_CALL = 256

# Detects tokenizers that are whitespace-sensitive or look across word boundaries: they encode
# this text differently as a whole than word by word.
_PROBE_TEXT = " It's New York,  12 34\n\tof the\r\n... caf\u00e9 \u0301s !".encode()
# A sentinel word that almost never occurs in real text.
_SEPARATOR = b" \x01 "


def token_id_dtype(vocabulary_size: int) -> np.dtype:
    """Return the narrowest token id dtype, halving storage and shuffle size for most models."""
    return np.dtype(np.uint16 if vocabulary_size <= 1 << 16 else np.uint32)


class TextEncoder:
    """Encodes full texts using a `tokenizers` JSON definition, without adding special tokens."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        self.dtype = token_id_dtype(self.size)
        self._spellings = WordCache(self._spell_together, pa.binary())
        self._divider, text_ids, *word_ids = self._spell(
            [_SEPARATOR, _PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        self._word_by_word = (
            text_ids == b"".join(word_ids) and len(self._divider) == self.dtype.itemsize
        )
        self._plain = self._plain_encoder(json.loads(tokenizer_json)["model"])

    def encode(self, texts: pa.Array) -> RaggedArray:
        if self._word_by_word:
            words = WordBatch.of(texts)
            return words.spell(self._spell_different(words.different), self.dtype)
        return RaggedArray.from_binary(
            pa.array(self._spell(texts.to_pylist()), pa.binary()), self.dtype
        )

    def _plain_encoder(self, model: dict) -> PlainWordEncoder | None:
        """Return the fast-path encoder if it matches the tokenizer on letters and punctuation."""
        if not PlainWordEncoder.supports(model):
            return None
        encoder = PlainWordEncoder(model)
        probe = " ".join(
            f"{char} {char}ing The{char}{mark}"
            for char, mark in zip(LETTERS, cycle(PUNCTUATION))
        )
        ids = encoder.encode(pa.array(probe.split())).values.astype(self.dtype)
        return encoder if [ids.tobytes()] == self._spell([probe.encode()]) else None

    def _spell_different(self, words: pa.Array) -> pa.Array:
        if not self._plain:
            return self._spellings(words)
        is_plain = self._plain.accepts(words)
        ids = self._plain.encode(words.filter(is_plain))
        plain_ids = ids.with_values(ids.values.astype(self.dtype)).to_binary()
        fallback_ids = self._spellings(words.filter(~is_plain)).cast(plain_ids.type)
        indices = (
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays([plain_ids, fallback_ids]).take(indices)

    def _spell(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [
            array(self.dtype.char, encoding.ids).tobytes() for encoding in encodings
        ]

    def _spell_together(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode words in separator-joined batches to amortise the per-call overhead."""
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            [joined] = self._spell([_SEPARATOR.join(batch)])
            ids = np.frombuffer(joined, self.dtype)
            is_separator = ids == np.frombuffer(self._divider, self.dtype)
            offsets = np.concatenate([[0], np.flatnonzero(is_separator), [len(ids)]])
            encodings = RaggedArray(ids, offsets).where(~is_separator).to_binary()
            if len(encodings) == len(batch):
                yield from encodings.to_numpy(zero_copy_only=False)
            else:
                yield from self._spell(batch)


class WordEncoder:
    """Encodes each word independently with a SentencePiece model, so whitespace has no effect."""

    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        self.size = self._processor.get_piece_size()
        self.dtype = token_id_dtype(self.size)
        self.end_id = self._processor.eos_id()
        if self.end_id < 0:
            raise ValueError("the model has no end-of-text piece")
        self._spellings = WordCache(self._spell, pa.binary())

    def encode(self, words: WordBatch) -> RaggedArray:
        """Return the token ids of each text, followed by the EOS id."""
        return words.spell(self._spellings(words.different), self.dtype).ending_in(
            self.end_id
        )

    def _spell(self, words: list[bytes]) -> list[bytes]:
        decoded = [word.decode(errors="replace") for word in words]
        encodings = self._processor.encode(decoded, num_threads=1)
        return [array(self.dtype.char, ids).tobytes() for ids in encodings]
