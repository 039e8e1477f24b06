"""Convert between Arrow batches and NumPy arrays inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(
    texts: pa.Array, max_bytes: int = 1 << 20, max_rows: int = 4096
) -> Iterator[slice]:
    """Split a batch into slices capped by bytes and rows, keeping working memory independent of batch size.

    A text longer than ``max_bytes`` gets its own slice.
    """
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose row ``i`` contains ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values and row offsets. Null lists are treated as empty."""
    sizes = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(zero_copy_only=False), sizes_to_offsets(
        sizes
    )


def filter_lists(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> pa.ListArray:
    """Build a list array from ``values`` and ``offsets``, keeping only the values where ``mask`` is true."""
    indices = np.flatnonzero(mask)
    return to_list_array(values[indices], np.searchsorted(indices, offsets))


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return a mask of the ``values`` found in ``value_set``, using a hash lookup to avoid NumPy's sort."""
    return pc.is_in(pa.array(values), value_set=pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )
