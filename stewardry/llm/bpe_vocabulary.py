"""Byte-level BPE vocabulary loading, pre-tokenization, merging and token decoding."""

import heapq
import json
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from stewardry.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    run_start_mask,
)

# Maximum word length for the vectorized merge, whose cost is quadratic in word length.
SHORT_WORD_BYTES = 64

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary(NamedTuple):
    """Lookup tables for a tokenizer, about 2 MB for 50,000 tokens.

    Attributes:
        byte_ids: Token ID of each byte value.
        pairs: Sorted merge pairs, each packed as ``left << 32 | right``, followed by a sentinel.
        ranks: Merge rank of each pair. Lower ranks merge first.
        merged: Token ID produced by each merge, indexed by rank.
        spellings: Concatenated bytes of all tokens, in token ID order.
        spelling_offsets: Start offset of each token in ``spellings``.
        specials: Mapping of special tokens to their IDs. These tokens match anywhere in the text.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    spellings: np.ndarray
    spelling_offsets: np.ndarray
    specials: dict[bytes, int]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizers`` JSON file, raising ``ValueError`` unless it defines plain byte-level BPE."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += [
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores visible Latin-1 bytes as is and remaps the rest to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 32
    ]
    alphabet = [
        chr(256 + remapped_bytes.index(byte)) if byte in remapped_bytes else chr(byte)
        for byte in range(256)
    ]
    byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
    token_to_id = model["vocab"]
    special_tokens = {token["content"].encode(): token["id"] for token in added_tokens}
    id_to_bytes = {token_id: token for token, token_id in special_tokens.items()}
    regular_tokens = {
        token_id: token.translate(byte_decoder)
        for token, token_id in token_to_id.items()
        if token_id not in id_to_bytes
    }
    id_to_bytes |= {
        token_id: token.encode("latin-1") for token_id, token in regular_tokens.items()
    }
    token_bytes = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]

    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    pairs = np.array(
        [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
        np.int64,
    )
    order = np.argsort(pairs)
    return Vocabulary(
        np.array([token_to_id[char] for char in alphabet]),
        np.append(pairs[order], np.iinfo(np.int64).max),
        np.append(order, _NO_MERGE),
        np.array([token_to_id[left + right] for left, right in merges], np.int64),
        np.frombuffer(b"".join(token_bytes), np.uint8),
        lengths_to_offsets(np.array(list(map(len, token_bytes)))),
        special_tokens,
    )


class WordSplitter:
    """Vectorized pre-tokenizer that finds the same word boundaries as the byte-level split regex.

    Which characters count as letters or numbers depends on the Unicode version, so each code point is
    classified with the ``tokenizers`` library on first use and the result is cached.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._kinds = np.zeros(0x110000, np.uint8)
        special_tokens = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = re.compile(
            "|".join(re.escape(token.decode()) for token in special_tokens) or "(?!)"
        )

    def boundaries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of all word boundaries. The texts must be valid UTF-8."""
        text = data.tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        char_classes = self._kinds_of(code_points)
        special_spans = np.array(
            [match.span() for match in self._special.finditer(text)], np.int64
        ).reshape(-1, 2)
        # The edges of texts and special tokens are hard boundaries that no match or lookahead may cross.
        is_hard_boundary = np.zeros(len(code_points) + 1, bool)
        is_hard_boundary[np.searchsorted(byte_offsets, offsets)] = is_hard_boundary[
            special_spans
        ] = True

        is_word_start = np.append(run_start_mask(char_classes), True)
        is_last_space = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_hard_boundary[1:-1]
        )
        is_word_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
        is_word_start[:-2] |= is_last_space
        is_word_start |= is_hard_boundary
        apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for lookahead, char in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + lookahead]]
                matches = matches[code_points[matches + lookahead] == ord(char)]
            is_word_start[matches + 1], is_word_start[matches + len(suffix) + 1] = (
                False,
                True,
            )
        is_word_start[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return byte_offsets[np.flatnonzero(is_word_start)]

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(code_points)
        if char_classes.all():
            return char_classes
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[char_classes == _UNKNOWN]).tolist():
            probes = (("a", _LETTER), ("1", _NUMBER), ("!", _OTHER))
            self._kinds[code_point] = next(
                (
                    char_class
                    for char, char_class in probes
                    if len(pre_tokenize(char + chr(code_point))) == 1
                ),
                _SPACE,
            )
        return self._kinds.take(code_points)


def apply_merges(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to non-empty words and return the token IDs and per-word offsets.

    The pair with the lowest rank merges first, with ties going to the leftmost pair.
    """
    symbols = vocabulary.byte_ids[data]
    lengths = np.diff(offsets)
    is_short = lengths <= SHORT_WORD_BYTES
    _merge_vectorized(vocabulary, symbols, offsets[:-1][is_short], lengths[is_short])
    if not is_short.all():
        merge_ranks = dict(
            zip(vocabulary.pairs.tolist(), vocabulary.ranks.tolist(), strict=True)
        )
        for word_index in np.flatnonzero(~is_short):
            span = slice(offsets[word_index], offsets[word_index + 1])
            symbols[span] = _merge_by_heap(
                merge_ranks, vocabulary.merged, symbols[span].tolist()
            )
    token_positions = np.flatnonzero(symbols >= 0)
    return symbols[token_positions].astype(np.int32), np.searchsorted(
        token_positions, offsets
    )


def decode_to_bytes(
    vocabulary: Vocabulary, token_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode rows of token IDs into flat bytes and row offsets, skipping out-of-vocabulary IDs."""
    token_offsets = vocabulary.spelling_offsets
    starts = token_offsets.take(token_ids, mode="clip")
    lengths = token_offsets.take(token_ids.astype(np.int64) + 1, mode="clip") - starts
    return (
        vocabulary.spellings[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths)[offsets],
    )


def _merge_vectorized(
    vocabulary: Vocabulary, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> None:
    """Merge ``symbols`` in place, one pair per word per iteration. The right symbol of a merged pair is set to -1."""

    def lookup_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = symbols[left] << 32 | symbols[right]
        indices = np.searchsorted(vocabulary.pairs, pairs)
        return np.where(
            vocabulary.pairs[indices] == pairs, vocabulary.ranks[indices], _NO_MERGE
        )

    positions = concat_ranges(starts, lengths)
    ranks = lookup_ranks(positions, np.roll(positions, -1))
    while len(lengths):
        word_offsets = lengths_to_offsets(lengths)
        ranks[word_offsets[1:] - 1] = _NO_MERGE
        best_merges = np.minimum.reduceat(
            ranks << 32 | np.arange(len(ranks)), word_offsets[:-1]
        )
        has_merge = best_merges >> 32 != _NO_MERGE
        best_merges = best_merges[has_merge]
        merge_indices = best_merges & 0xFFFFFFFF
        symbols[positions[merge_indices]], symbols[positions[merge_indices + 1]] = (
            vocabulary.merged[best_merges >> 32],
            -1,
        )
        ranks[merge_indices - 1] = lookup_ranks(
            positions[merge_indices - 1], positions[merge_indices]
        )
        ranks[merge_indices] = lookup_ranks(
            positions[merge_indices], positions.take(merge_indices + 2, mode="clip")
        )
        is_active = has_merge[row_indices(lengths)]
        is_active[merge_indices + 1] = False
        positions = positions[is_active]
        ranks = ranks[is_active]
        lengths = lengths[has_merge] - 1


def _merge_by_heap(
    merge_ranks: dict[int, int], merged_ids: np.ndarray, symbols: list[int]
) -> list[int]:
    """Merge one long word in O(n log n) using a min-heap. The right symbol of a merged pair is set to -1."""
    symbols.append(-1)
    next_pos = list(range(1, len(symbols) + 1))
    prev_pos = list(range(-1, len(symbols)))
    heap: list[tuple[int, int]] = []

    def lookup_rank(pos: int) -> int | None:
        return merge_ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])

    def push_candidate(pos: int) -> None:
        if pos >= 0 and (rank := lookup_rank(pos)) is not None:
            heapq.heappush(heap, (rank, pos))

    for pos in range(len(symbols) - 1):
        push_candidate(pos)
    while heap:
        rank, pos = heapq.heappop(heap)
        if lookup_rank(pos) == rank:
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = int(merged_ids[rank]), -1
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[right_pos]] = pos
            push_candidate(prev_pos[pos])
            push_candidate(pos)
    return symbols[:-1]
