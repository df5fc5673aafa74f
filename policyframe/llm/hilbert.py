"""Places of grid points along a Hilbert curve, in any number of dimensions."""

from __future__ import annotations

import numpy as np


def hilbert_places(points: np.ndarray, bits: int) -> np.ndarray:
    """How far along the curve each row of ``points`` lies.

    ``points`` has one column per dimension, with whole numbers from 0 to 2^bits
    - 1; dimensions times bits may reach 63.  Neighbours on the curve are
    neighbours in space.  The steps follow Skilling's transpose form: undo the
    turns of the curve from the largest cells to the smallest, then take the Gray
    code of what is left.
    """
    axes = [column.astype(np.int64) for column in points.T]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(len(axes)):
            upper = (axes[axis] >> level) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axes[axis]) & below)
            axes[axis] = axes[axis] ^ swapped
            axes[0] = axes[0] ^ swapped ^ np.where(upper, below, 0)
    for axis in range(1, len(axes)):
        axes[axis] = axes[axis] ^ axes[axis - 1]
    turned = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    place = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            place = (place << 1) | (((axis ^ turned) >> level) & 1)
    return place
