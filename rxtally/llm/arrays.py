"""NumPy helpers for ragged arrays, stored as flat values plus row `offsets`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row with a ufunc such as `np.add`. Empty rows reduce to 0."""
    non_empty = offsets[1:] > offsets[:-1]
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros((len(non_empty), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first position and every position where any key changes."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split consecutive rows into balanced chunks that exceed `target_size` by at most one row."""
    offsets = lengths_to_offsets(sizes)
    num_chunks = max(1, -(-int(offsets[-1]) // target_size))
    boundaries = np.searchsorted(
        offsets, np.arange(num_chunks) * int(offsets[-1]) // num_chunks
    )
    boundaries = np.unique(np.append(boundaries, len(sizes))).tolist()
    return map(slice, boundaries, boundaries[1:])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_values_by_row(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values into `num_rows` lists. `row_indices` must be sorted in ascending order."""
    return to_list_array(values, np.searchsorted(row_indices, np.arange(num_rows + 1)))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
