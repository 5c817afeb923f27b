"""Hilbert curve indexing in any number of dimensions (Skilling, 2004)."""

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of integer coordinates below ``2**bits``.

    Consecutive indices are adjacent grid points. Dimensions times ``bits`` must not exceed 63.
    """
    axes = points.T.astype(np.int64)
    if len(axes) * bits > 63:
        raise ValueError("the positions would not fit 63 bits")

    # From coarse to fine, undo the reflections and swaps that the curve makes in each sub-cube.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are now the Gray code of the index.
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
