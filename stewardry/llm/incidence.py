"""Sparse document-by-shingle incidence matrix and its product with its transpose, computed for a single tile."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stewardry.llm.arrays import (
    HASH_MULTIPLIER,
    flatten_bytes,
    lengths_to_offsets,
    row_indices,
    slice_by_cost,
    concat_ranges,
    run_start_mask,
    mix64,
    hash_spans,
    word_spans,
)

# A dense product does about this many multiplications in the time that one sparse pair takes.
_DENSE_SPEEDUP = 256
_DENSE_BLOCK_CELLS = 1 << 21
_PAIRS_AT_ONCE = 1 << 20


class IncidenceMatrix(NamedTuple):
    """A binary matrix in CSR format: row ``i`` has ones at the distinct ``columns[offsets[i]:offsets[i + 1]]``."""

    columns: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of non-zero entries in each row."""
        return np.diff(self.offsets)


def shingle_incidence(texts: pa.Array, words: int) -> IncidenceMatrix:
    """Return each text's distinct shingles (n-grams of ``words`` words) as sorted 64-bit hashes.

    A shorter text forms a single shingle. Words are split on ASCII whitespace, and only A to Z are lower-cased.
    """
    data, offsets = flatten_bytes(texts)
    starts, ends, word_offsets = word_spans(data, offsets)
    counts = np.diff(word_offsets)
    # Zero-pad each text so that shingles never cross into the next one and short texts still fill a shingle.
    padded_starts = lengths_to_offsets(counts + words)
    padded = np.zeros(padded_starts[-1], np.uint64)
    lowered = np.frombuffer(data.tobytes().lower(), np.uint8)
    padded[concat_ranges(padded_starts[:-1], counts)] = hash_spans(
        lowered, starts, ends
    )
    hashes = padded
    for shift in range(1, words):
        hashes = mix64(hashes[:-1] * HASH_MULTIPLIER + padded[shift:])

    counts = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    shingles = hashes[concat_ranges(padded_starts[:-1], counts)]
    bounds = lengths_to_offsets(counts)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        shingles[start:end].sort()
    distinct = np.flatnonzero(run_start_mask(shingles, row_indices(counts)))
    return IncidenceMatrix(shingles[distinct], np.searchsorted(distinct, bounds))


def overlap_counts(left: IncidenceMatrix, right: IncidenceMatrix) -> np.ndarray:
    """Compute ``left @ right.T``: the number of columns shared by each pair of rows.

    Columns present in most rows, as with near-duplicates, are multiplied as dense blocks. The remaining sparse
    columns contribute few pairs, which are accumulated individually.
    """
    shape = len(left.sizes), len(right.sizes)
    vocab, inverse = np.unique(
        np.concatenate([left.columns, right.columns]), return_inverse=True
    )
    columns = np.split(inverse, [len(left.columns)])
    col_counts = [np.bincount(side, minlength=len(vocab)) for side in columns]
    col_offsets = [lengths_to_offsets(side) for side in col_counts]
    rows = [
        row_indices(matrix.sizes)[np.argsort(side)]
        for matrix, side in zip((left, right), columns, strict=True)
    ]

    def gather_rows(side: int, col_ids: np.ndarray) -> np.ndarray:
        return rows[side][
            concat_ranges(col_offsets[side][col_ids], col_counts[side][col_ids])
        ]

    def to_dense_block(side: int, col_ids: np.ndarray) -> np.ndarray:
        block = np.zeros((len(col_ids), shape[side]), np.float32)
        block[row_indices(col_counts[side][col_ids]), gather_rows(side, col_ids)] = 1
        return block

    pair_counts = col_counts[0] * col_counts[1]
    is_dense = pair_counts * _DENSE_SPEEDUP > shape[0] * shape[1]
    dense_cols = np.flatnonzero(is_dense)
    sparse_cols = np.flatnonzero(~is_dense & (pair_counts > 0))
    counts = np.zeros(shape, np.int64)
    block_width = max(1, _DENSE_BLOCK_CELLS // max(shape))
    for start in range(0, len(dense_cols), block_width):
        col_ids = dense_cols[start : start + block_width]
        counts += (to_dense_block(0, col_ids).T @ to_dense_block(1, col_ids)).astype(
            np.int64
        )
    for batch in slice_by_cost(pair_counts[sparse_cols], _PAIRS_AT_ONCE):
        col_ids = sparse_cols[batch]
        entry_cols = np.repeat(col_ids, col_counts[0][col_ids])
        flat_idx = np.repeat(
            gather_rows(0, col_ids) * shape[1], col_counts[1][entry_cols]
        ) + gather_rows(1, entry_cols)
        np.add.at(counts.reshape(-1), flat_idx, 1)
    return counts


def component_labels(
    left: np.ndarray, right: np.ndarray, node_count: int
) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given edges from ``left`` to ``right``."""
    labels = np.arange(node_count)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        left, right = labels[left], labels[right]
        left, right = left[left != right], right[left != right]
    return labels
