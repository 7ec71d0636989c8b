"""NumPy and Arrow helpers for ragged arrays: many short segments stored contiguously in one flat array."""

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: long, end: long>>"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal keys."""
    is_run_start = np.ones(len(sorted_keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [keys[1:] != keys[:-1] for keys in sorted_keys]
    )
    return is_run_start


def duplicate_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Given a `run_starts` mask, mark every row with a duplicated key, including the first occurrence."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def list_column(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_column(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Encode each segment as one binary value, so the JVM can transfer it without deserializing its elements."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def read_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `binary_column` into segment lengths and a flat array of values."""
    blobs = column.to_pylist()
    lengths = (
        np.fromiter(map(len, blobs), np.int64, len(blobs)) // np.dtype(dtype).itemsize
    )
    return lengths, np.frombuffer(b"".join(blobs), dtype)


def merge_spans(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Merge overlapping or adjacent `[start, end)` spans and return a sorted list of spans for each text."""
    order = np.lexsort((starts, text_indices))
    text_indices = text_indices[order].astype(np.int64)
    starts = starts[order].astype(np.int64)
    base = text_indices << 32
    max_ends = np.maximum.accumulate(base + ends[order])
    is_start = np.ones(len(order), bool)
    is_start[1:] = (base + starts)[1:] > max_ends[:-1]
    spans = pa.StructArray.from_arrays(
        [starts[is_start], (max_ends - base)[np.roll(is_start, -1)]], ["start", "end"]
    )
    return list_column(
        lengths_to_offsets(np.bincount(text_indices[is_start], minlength=n_texts)),
        spans,
    )
