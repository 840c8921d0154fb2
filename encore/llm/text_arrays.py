"""Many texts at once as one array of bytes, and the powers that hash their parts.

A string of numbers is hashed as a polynomial in ``BASE``, modulo 2 ** 64.  With the
sums up to every place, any part's hash is one subtraction and one product away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
#: Bytes of text worked on at a time: few enough for a processor's cache.
SLICE = 1 << 18

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers_up_to(n: int) -> list[np.ndarray]:
    """Powers of ``BASE`` and of its inverse, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 2 ** 64))):
            _powers[i] = np.cumprod(np.array([1] + [base] * (max(n, SLICE) - 1), dtype=np.uint64))
    return _powers


def text_slices(texts: pa.BinaryArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Some neighbouring texts at a time: the first one's index, all their bytes, and where each ends in these."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    content = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    begin = 0
    while begin < len(texts):
        stop = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + SLICE, side="right")) - 1)
        yield begin, content[offsets[begin]: offsets[stop]], offsets[begin + 1: stop + 1] - offsets[begin]
        begin = stop
