"""Words of many texts at once, found on their UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def joined(texts: pa.Array) -> np.ndarray:
    """The bytes of all texts, with a line feed between one and the next."""
    rows = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts.cast(pa.string()))
    return np.frombuffer(pc.binary_join(rows, "\n")[0].as_buffer(), np.uint8)


def words_in(data: np.ndarray, inside: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The stretches of ``data`` whose bytes are all ``inside`` a word, and where they start."""
    padded = np.zeros(len(data) + 2, dtype=np.int8)
    padded[1:-1] = inside
    edges = np.flatnonzero(np.diff(padded))
    starts, stops = edges[::2], edges[1::2]
    offsets = np.zeros(len(starts) + 1, dtype=np.int32)
    np.cumsum(stops - starts, out=offsets[1:])
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside])), starts


def portions(texts: pa.Array, most_bytes: int) -> list[pa.Array]:
    """``texts`` in order, in arrays of about ``most_bytes`` bytes; a longer text is on its own."""
    numbers = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(texts)]
    return [texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]
