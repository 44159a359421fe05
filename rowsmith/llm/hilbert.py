"""Locality-preserving Hilbert curve keys: consecutive keys map to adjacent cells."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates below `2**bits` (Skilling 2004).

    The total number of bits across all dimensions must not exceed 63.
    """
    axes = coordinates.T.astype(np.int64, order="C")
    # From coarse to fine, rotate and reflect each sub-cube into the curve's canonical orientation.
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits now form the Gray code of the index.
    keys = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
