"""Arrow batching and flat NumPy buffer utilities for vectorized text processing."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and n + 1 offsets of a string or binary column. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of `data` between consecutive element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches so that every output batch except the last holds at least `min_bytes`."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(part.nbytes for part in pending) >= min_bytes:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def slices_by_size(texts: pa.Array, max_bytes: int, max_rows: int) -> Iterator[slice]:
    """Split a column into consecutive slices within `max_bytes` and `max_rows`. Oversized values get one slice each."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        max_stop = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + max_bytes,
                side="right",
            )
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so that no group spans batches, yielding each batch with its per-row group IDs.

    The input must be sorted by `key_columns`, which must be numeric.
    """
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_changed = np.any(
            [np.diff(rows[column].to_numpy()) != 0 for column in key_columns], axis=0
        )
        group_ids = np.append(0, np.cumsum(key_changed))
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        if last_group_start:
            yield rows[:last_group_start], group_ids[:last_group_start]
        pending = [rows[last_group_start:]]
    for rows in pending:
        yield rows, np.zeros(rows.num_rows, np.int64)
