"""A run-length Burrows-Wheeler transform (BWT) index of one shard, based on Gagie, Navarro and Prezza (2018).

The suffix array is sampled only at the start and end of each run, so more repetitive texts give a smaller
index and need fewer suffix comparisons.
"""

from typing import NamedTuple

import numpy as np

from stewardry.llm.arrays import uint64_windows, run_start_mask


class RunLengthIndex(NamedTuple):
    """The run-length encoded BWT of ``text``, where each position in ``stops`` is a unique sentinel symbol.

    Attributes:
        symbols: Symbol of each run: a sentinel's index, or a byte value plus the number of sentinels.
        lengths: Length of each run.
        first_suffixes: Text position of the suffix at the start of each run.
        last_suffixes: Text position of the suffix at the end of each run.
    """

    text: np.ndarray
    stops: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray


def build_index(data: np.ndarray, offsets: np.ndarray) -> RunLengthIndex:
    """Index one or more texts. A sentinel is appended to each so that matches cannot cross text boundaries."""
    text_count = len(offsets) - 1
    text = np.insert(data, offsets[1:], 0)
    sentinels = offsets[1:] + np.arange(text_count)
    symbols = text.astype(np.int64) + text_count
    symbols[sentinels] = np.arange(text_count)
    suffix_array = _build_suffix_array(symbols)
    bwt = symbols[suffix_array - 1]
    run_starts = np.flatnonzero(run_start_mask(bwt))
    lengths = np.diff(run_starts, append=len(text))
    return RunLengthIndex(
        text,
        sentinels,
        bwt[run_starts],
        lengths,
        suffix_array[run_starts],
        suffix_array[run_starts + lengths - 1],
    )


def matching_statistics(index: RunLengthIndex) -> tuple[np.ndarray, np.ndarray]:
    """Return, in text order, each suffix's lexicographic predecessor and their longest common prefix (LCP) length.

    At the start of a run, the predecessor is the sampled end of the previous run. Elsewhere, the match from
    the previous text position continues, one byte shorter.
    """
    size = len(index.text)
    predecessor_at = np.full(size, -1)
    predecessor_at[index.first_suffixes] = np.roll(index.last_suffixes, 1)
    samples = np.flatnonzero(predecessor_at >= 0)
    predecessors = predecessor_at[samples]
    gaps = np.diff(samples, append=size)
    positions = np.arange(size)
    match_ends = samples + _common_prefix_lengths(index, samples, predecessors)
    return (
        np.repeat(predecessors - samples, gaps) + positions,
        np.repeat(match_ends, gaps) - positions,
    )


def has_earlier_occurrence(index: RunLengthIndex, length: int) -> np.ndarray:
    """Return a mask of the positions whose substring of ``length`` bytes also starts at an earlier position.

    Matches of at least ``length`` bytes link all occurrences into a chain, which is resolved by pointer doubling.
    """
    predecessors, lcp = matching_statistics(index)
    positions = np.arange(len(predecessors))
    roots = np.where(lcp >= length, predecessors, positions)
    while not np.array_equal(next_roots := roots[roots], roots):
        roots = next_roots
    earliest = positions.copy()
    np.minimum.at(earliest, roots, positions)
    return earliest[roots] < positions


def _common_prefix_lengths(
    index: RunLengthIndex, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    next_sentinel = np.repeat(index.stops, np.diff(index.stops, prepend=-1))
    max_lengths = np.minimum(next_sentinel[left] - left, next_sentinel[right] - right)
    windows = uint64_windows(index.text)
    lcp = np.zeros(len(left), np.int64)
    active = np.flatnonzero(max_lengths)
    while len(active):
        matched_bytes = lcp[active]
        diff_bits = (
            windows[left[active] + matched_bytes]
            ^ windows[right[active] + matched_bytes]
        )
        matched_bytes += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        lcp[active] = matched_bytes
        active = active[(diff_bits == 0) & (matched_bytes < max_lengths[active])]
    return np.minimum(lcp, max_lengths)


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size = len(symbols)
    position_bits = size.bit_length()
    symbol_bits = int(symbols.max() + 1).bit_length()
    prefix_length = (63 - position_bits) // symbol_bits
    padded = np.concatenate([symbols, np.zeros(prefix_length, np.int64)])
    keys = symbols
    for shift in range(1, prefix_length):
        keys = keys << symbol_bits | padded[shift : shift + size]

    tied = np.arange(size)
    slots = np.arange(size)
    rank = np.empty(size, np.int32)
    while len(tied):
        keys, tied = _sort_keys_with_positions(keys, tied, position_bits)
        is_run_start = run_start_mask(keys)
        first_slot = np.maximum.accumulate(slots * is_run_start)
        rank[tied] = first_slot
        unresolved = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        tied, slots = tied[unresolved], slots[unresolved]
        keys = first_slot[unresolved] << position_bits | rank[tied + prefix_length]
        prefix_length *= 2
    suffix_array = np.empty(size, np.int64)
    suffix_array[rank] = np.arange(size)
    return suffix_array


def _sort_keys_with_positions(
    keys: np.ndarray, positions: np.ndarray, position_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Pairs that fit in one int64 are packed, which is several times faster than argsort."""
    if int(keys.max()).bit_length() + position_bits > 63:
        order = np.argsort(keys)
        return keys[order], positions[order]
    packed = keys << position_bits | positions
    packed.sort()
    return packed >> position_bits, packed & (1 << position_bits) - 1
