"""A minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, 2001), in a flat array.

Words with a common prefix share arcs. Each arc emits the next ids common to all words that pass through it,
so states differ only in their remaining input and output. Equivalent states are merged, so words also share
suffixes. The array contains no pointers and can be read directly from a memory-mapped file.
"""

from collections.abc import Mapping
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

from stewardry.llm.arrays import lengths_to_offsets, concat_ranges

# End-of-word marker. All other arc labels are byte values.
_END_LABEL = 256
_LABEL_BITS = 9
_CELL_DTYPE = np.dtype("<i8")


class Transducer(NamedTuple):
    """Arc table sorted by ``keys``, encoded as ``state << 9 | label``. The last state is the initial state."""

    keys: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray


def compile_transducer(lexicon: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Compile words and their token ids into a serialized transducer. Words must be at most a few hundred bytes."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        entries: list[tuple[tuple, tuple]], depth: int, emitted_count: int
    ) -> int:
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            arc_entries = list(group)
            output_prefix = (
                commonprefix([ids for _, ids in arc_entries])
                if len(arc_entries) > 1
                else arc_entries[0][1]
            )
            target = (
                0
                if label == _END_LABEL
                else build_state(arc_entries, depth + 1, len(output_prefix))
            )
            arcs.append((label, target, output_prefix[emitted_count:]))
        return states.setdefault(tuple(arcs), len(states))

    build_state(
        sorted(((*word, _END_LABEL), ids) for word, ids in lexicon.items()), 0, 0
    )
    arcs = [
        (state << _LABEL_BITS | label, *rest)
        for outgoing, state in states.items()
        for label, *rest in outgoing
    ]
    keys, targets, outputs = zip(*arcs, strict=True) if arcs else ((), (), ())
    offsets = lengths_to_offsets(np.array(list(map(len, outputs)), np.int64))
    sections = [
        [len(arcs)],
        keys,
        targets,
        offsets,
        [token for ids in outputs for token in ids],
    ]
    return b"".join(np.array(section, _CELL_DTYPE).tobytes() for section in sections)


def mmap_transducer(path: str) -> Transducer:
    """Memory-map a compiled transducer so that all tasks on a machine share its pages."""
    data = np.asarray(np.memmap(path, _CELL_DTYPE, "r"))
    arc_count = int(data[0])
    return Transducer(
        *np.split(data[1:], [arc_count, 2 * arc_count, 3 * arc_count + 1])
    )


def transduce(
    fst: Transducer, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' token ids and per-word offsets using a vectorized traversal. Unknown words produce no ids."""
    if not len(fst.keys):
        return np.zeros(0, np.int32), np.zeros_like(offsets)
    labels = np.insert(data.astype(np.int64), offsets[1:], _END_LABEL)
    bounds = offsets + np.arange(len(offsets))
    matched_arcs = np.full(len(labels), -1)
    positions = bounds[:-1]
    states = np.full(len(positions), fst.keys[-1] >> _LABEL_BITS)
    while len(positions):
        keys = states << _LABEL_BITS | labels[positions]
        arcs = np.searchsorted(fst.keys[:-1], keys)
        has_arc = fst.keys[arcs] == keys
        positions = positions[has_arc]
        arcs = arcs[has_arc]
        matched_arcs[positions] = arcs
        states = fst.targets[arcs]
        positions = positions[states > 0] + 1
        states = states[states > 0]

    path_lengths = np.diff(bounds) * (matched_arcs[bounds[1:] - 1] >= 0)
    path = matched_arcs[concat_ranges(bounds[:-1], path_lengths)]
    starts = fst.output_offsets[path]
    counts = fst.output_offsets[path + 1] - starts
    return (
        fst.outputs[concat_ranges(starts, counts)].astype(np.int32),
        lengths_to_offsets(counts)[lengths_to_offsets(path_lengths)],
    )
