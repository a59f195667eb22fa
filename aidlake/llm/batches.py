"""Text columns of Arrow batches as NumPy buffers, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def as_bytes(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as one large-binary array; null becomes the empty string."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays([c.cast(pa.large_binary()) for c in column.chunks] or [pa.array([], pa.large_binary())])
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(all bytes, offsets of length n + 1) of a large-binary array."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, end) row ranges that hold about ``limit`` bytes each; a longer text stands alone."""
    _, offsets = buffer(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, end
        start = end


def runs(values: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of each run of equal neighbours."""
    if not len(values):
        return []
    cuts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]])).tolist()
    return list(zip(cuts[:-1], cuts[1:], strict=True))
