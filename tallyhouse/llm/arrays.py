"""NumPy helpers for Python tasks that process documents in batches.

Ragged lists are stored as a flat array plus `offsets`: list i is `flat[offsets[i]:offsets[i + 1]]`.
"""

import ctypes
import io
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def hash64(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each integer. Distinct integers never collide."""
    bits = values.astype(np.uint64)
    bits += GOLDEN_GAMMA
    bits ^= bits >> 30
    bits *= _MIX_MULTIPLIER_1
    bits ^= bits >> 27
    bits *= _MIX_MULTIPLIER_2
    bits ^= bits >> 31
    return bits


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets into a flat array."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the values by group id using exact integer arithmetic."""
    sums = np.zeros(num_groups, np.int64)
    np.add.at(sums, group_ids, values.astype(np.int64, copy=False))
    return sums


def factorize_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def factorize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer matrix's distinct rows in order of appearance, and each input row's index into them."""
    encoded = _to_row_keys(matrix).dictionary_encode()
    num_distinct = len(encoded.dictionary)
    width = matrix.shape[1]
    distinct_rows = np.frombuffer(
        encoded.dictionary.buffers()[1] or b"", matrix.dtype, num_distinct * width
    )
    return distinct_rows.reshape(
        num_distinct, width
    ), encoded.indices.to_numpy().astype(np.int64)


def find_rows(query_rows: np.ndarray, lookup_rows: np.ndarray) -> np.ndarray:
    """Return the index of each query row in the integer matrix `lookup_rows`, or -1 if it is not found."""
    return (
        pc.index_in(_to_row_keys(query_rows), _to_row_keys(lookup_rows))
        .fill_null(-1)
        .to_numpy()
    )


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays to a single binary value, preserving their dtypes and shapes."""
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return buffer.getvalue()


def deserialize_arrays(value: pa.Scalar) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(value.as_py())).values())


def release_memory() -> None:
    """Release freed memory to the OS. Spark reuses workers, which would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _to_row_keys(matrix: np.ndarray) -> pa.Array:
    if matrix.shape[1] == 1:
        return pa.array(matrix[:, 0])
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.ravel())]
    )
