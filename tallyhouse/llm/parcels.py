"""Compact binary serialization of rows of small integers, for word-level shuffles.

A Spark row costs tens of bytes and a microsecond, so one row per word would shuffle many times the
corpus size. Instead, each task serializes all rows for a destination address into one binary payload
(`parcel`), and Spark groups the payloads by address. Integers are encoded as LEB128 varints, seven bits
per byte, so payloads need no header and can be concatenated. In the worst case a payload holds a single
row, as in a regular shuffle.
"""

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.words import to_utf8_buffer

SCHEMA = "address bigint, n_rows bigint, parcel binary"


def serialize_rows(rows: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Serialize an int64 matrix into one payload per row range in `bounds`, or a single payload if omitted."""
    values = rows.astype(np.int64, copy=False).ravel().view(np.uint64)
    lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << bits
    value_offsets = lengths_to_offsets(lengths)

    data = np.empty(value_offsets[-1], np.uint8)
    positions = value_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1

    offsets = value_offsets[[0, -1] if bounds is None else bounds * rows.shape[1]]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def deserialize_rows(payloads: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Deserialize all payloads, in order, into an int64 matrix with `width` columns."""
    payloads = (
        payloads.combine_chunks() if isinstance(payloads, pa.ChunkedArray) else payloads
    )
    data = np.frombuffer(b"\0" + to_utf8_buffer(payloads)[0], np.uint8)
    positions = np.flatnonzero(data < 128)[1:]
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 127)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | (data[positions] & 127)
        remaining = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    return values.reshape(-1, width)


def argsort_by_address(addresses: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by address, matching the row order of `addressed`."""
    return np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )


def addressed(rows: np.ndarray, addresses: np.ndarray) -> pa.RecordBatch:
    """Group rows by destination address and serialize each group into one `SCHEMA` record."""
    order = argsort_by_address(addresses)
    addresses = addresses[order].astype(np.int64)
    group_starts = np.flatnonzero(np.diff(addresses, prepend=-1))
    bounds = np.append(group_starts, len(rows))
    payloads = serialize_rows(rows.take(order, axis=0), bounds)
    return pa.record_batch(
        {
            "address": addresses[group_starts],
            "n_rows": np.diff(bounds),
            "parcel": payloads,
        }
    )
