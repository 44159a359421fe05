"""SentencePiece vocabulary loading, and text segmentation at boundaries no piece can span."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from rowsmith.llm.arrays import RaggedArray, lengths_to_offsets
from rowsmith.llm.words import SPACE, is_utf8_start_byte

# The symbol SentencePiece uses for a space inside a piece.
SPACE_MARK = "▁"

# Any normalisation beyond escaping spaces would change this text.
_PROBE_TEXT = " ﬁne  Ａ\tb\u00a0e\u0301 "


@dataclass(frozen=True)
class Segments:
    """Texts split into segments that can be tokenised independently.

    `ends` holds each segment's end byte offset in `text`. Segments are dictionary-encoded: `codes`
    has one row per text, with indices into the distinct segments in `different`.
    """

    text: RaggedArray
    ends: np.ndarray
    codes: RaggedArray
    different: pa.Array


class PieceVocabulary:
    """The vocabulary of a lossless SentencePiece model (byte fallback, no normalisation)."""

    def __init__(self, model: bytes) -> None:
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self.byte_ids = [
            processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)
        ]
        expected = f" {_PROBE_TEXT}".replace(" ", SPACE_MARK)
        if (
            not all(processor.is_byte(self.byte_ids))
            or processor.normalize(_PROBE_TEXT) != expected
        ):
            raise ValueError(
                "the model must have byte fallback and leave text unnormalised"
            )
        piece_ids = range(processor.get_piece_size())
        special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
        self.scores = np.array(
            [processor.get_score(piece_id) for piece_id in piece_ids]
        )
        self.text_ids = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        }
        # Lookup table by adjacent byte pair: whether it can occur within one piece or character.
        self._joinable = np.tile(~is_utf8_start_byte(np.arange(256)), 256)
        piece_bytes = [piece.encode() for piece in self.text_ids]
        self._joinable[
            [a << 8 | b for piece in piece_bytes for a, b in zip(piece, piece[1:])]
        ] = True

    def segment(self, texts: pa.Array) -> Segments:
        """Prepend a space to each non-empty text and split it at boundaries no piece can span."""
        raw = RaggedArray.from_binary(texts)
        non_empty = raw.lengths > 0
        data = np.insert(raw.values, raw.bounds[:-1][non_empty], SPACE)
        text = RaggedArray(data, lengths_to_offsets(raw.lengths + non_empty))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text.bounds] = True
        bounds = np.flatnonzero(is_boundary)
        encoded = RaggedArray(data, bounds).to_binary().dictionary_encode()
        codes = RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(bounds, text.bounds)
        )
        return Segments(text, bounds[1:], codes, encoded.dictionary)
