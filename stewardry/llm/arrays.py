"""Whole-array helpers for the work inside tasks. A ragged array is flat values and the offsets of its rows."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The text that a task works on at a time. It bounds memory, and keeps the arrays near the processor's cache.
CHUNK_BYTES = 1 << 20

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# What a row counts for beside its bytes, so that a chunk's rows are bounded too.
_ROW_BYTES = 64
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all the spans, one span after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it. The first does."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for values in columns:
        heads[1:] |= values[1:] != values[:-1]
    return heads


def slice_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of the rows, each of which passes the limit by less than its last row's cost."""
    cuts = np.flatnonzero(run_start_mask(lengths_to_offsets(costs)[:-1] // limit))
    return (slice(*bounds) for bounds in pairwise([*cuts.tolist(), len(costs)]))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Strings or binaries without nulls as a ragged array of bytes, not copied."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A ragged array as Arrow lists."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def iter_text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of whole texts that hold about ``limit`` bytes."""
    return slice_by_cost(np.diff(flatten_bytes(texts)[1]) + _ROW_BYTES, limit)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut to about ``limit`` bytes of their ``text`` column."""
    return (
        batch[portion]
        for batch in batches
        for portion in iter_text_slices(batch["text"], limit)
    )


def word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The starts and ends of the words between ASCII white space, and the offsets of each text's words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    parted = inside[1:] != inside[:-1]
    parted[offsets] = True
    starts = np.flatnonzero(parted & inside[1:])
    return (
        starts,
        np.flatnonzero(parted & inside[:-1]),
        np.searchsorted(starts, offsets),
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """For each position and the end, the next eight bytes as one number, the first byte lowest."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def mask_leading_bytes(values: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    """Numbers from ``eight_bytes`` cut to their first bytes."""
    return values & _BYTE_MASKS[np.minimum(count, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers: the finalizer of SplitMix64."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all the bytes of each non-empty span."""
    counts = (ends - starts + 7) >> 3
    first = lengths_to_offsets(counts)
    at = np.repeat(starts - 8 * first[:-1], counts) + np.arange(0, 8 * first[-1], 8)
    remaining = np.repeat(ends, counts) - at
    lanes = mask_leading_bytes(uint64_windows(data)[at], remaining)
    sums = np.zeros(len(at) + 1, np.uint64)
    np.cumsum(
        mix64(mix64(lanes) + remaining.view(np.uint64) * HASH_MULTIPLIER), out=sums[1:]
    )
    return np.diff(sums[first])
