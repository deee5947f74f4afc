"""Learn word vectors by random indexing (Kanerva et al., 2000; Sahlgren, 2005) and pool them per document.

Each word has two *forms*: its spelling, hashed into a fixed number of buckets, and its word shape, such as
"uppercase ending in two exclamation marks". Each form has a random, sparse, ternary index vector and a learned
context vector: the sum of the index vectors of neighboring forms over all its occurrences in the corpus.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stewardry.llm.arrays import flatten_bytes, run_start_mask, hash_spans, word_spans
from stewardry.llm.totals import aggregate_text_counters

DIMENSIONS = 48
FEATURE_COUNT = 2 * DIMENSIONS + 3

# Byte classes used for word shapes. Unlisted bytes, mostly non-ASCII letters, default to the first class.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_LENGTH_CLASS_COUNT = 4
_SPELLING_COUNT = 1 << 15
_FORM_COUNT = _SPELLING_COUNT + len(_BYTE_CLASSES) ** 3 * _LENGTH_CLASS_COUNT * 2
_NONZEROS_PER_INDEX = 4


def learn_word_vectors(texts: DataFrame, seed: int) -> np.ndarray:
    """Learn one vector per form from ``text`` (7 MB in total): its index vector plus its normalized context vector."""
    nonzero_dims = (
        np.random.default_rng(seed)
        .random((_FORM_COUNT, DIMENSIONS))
        .argsort(axis=1)[:, :_NONZEROS_PER_INDEX]
    )
    nonzero_dims, signs = np.ascontiguousarray(nonzero_dims.T, np.uint8), np.resize(
        [1, -1], _NONZEROS_PER_INDEX
    )

    def update_contexts(sums: np.ndarray, chunk: pa.Array) -> None:
        spellings, shapes, offsets = _extract_word_forms(chunk)
        has_next = np.ones(len(spellings), bool)
        has_next[offsets[offsets > 0] - 1] = False
        bigram_starts = np.flatnonzero(has_next)
        for forms in (spellings, shapes):
            bigrams = forms[bigram_starts] * _FORM_COUNT + forms[bigram_starts + 1]
            bigrams, counts = np.unique(bigrams, return_counts=True)
            left, right = np.divmod(bigrams, _FORM_COUNT)
            for form, neighbor in ((left, right), (right, left)):
                for dims, sign in zip(nonzero_dims, signs, strict=True):
                    np.add.at(sums, form * DIMENSIONS + dims[neighbor], counts * sign)

    contexts = (
        aggregate_text_counters(texts, _FORM_COUNT * DIMENSIONS, update_contexts)
        .reshape(_FORM_COUNT, DIMENSIONS)
        .astype(np.float64)
    )
    vectors = contexts / np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
    vectors[np.arange(_FORM_COUNT), nonzero_dims] += signs[:, None] / np.sqrt(
        _NONZEROS_PER_INDEX
    )
    return vectors.astype(np.float32)


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return a feature vector for each text, or all zeros for a text without words.

    The features are the mean spelling vector, the mean shape vector, the norm of the mean spelling vector
    (higher when the words are similar), the fraction of distinct spellings, and the log word count.
    """
    spellings, shapes, offsets = _extract_word_forms(texts)
    features = np.zeros((len(texts), FEATURE_COUNT), np.float32)
    for row, (start, end) in zip(features, pairwise(offsets.tolist()), strict=True):
        if end > start:
            row[:DIMENSIONS], distinct_count = _mean_vector(
                vectors, spellings[start:end]
            )
            row[DIMENSIONS:-3], _ = _mean_vector(vectors, shapes[start:end])
            row[-2] = distinct_count / (end - start)
    features[:, -3] = np.linalg.norm(features[:, :DIMENSIONS], axis=1)
    features[:, -1] = np.log1p(np.diff(offsets))
    return features


def _mean_vector(vectors: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, int]:
    distinct_forms, counts = np.unique(forms, return_counts=True)
    return counts.astype(np.float32) @ vectors.take(distinct_forms, axis=0) / len(
        forms
    ), len(distinct_forms)


def _extract_word_forms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the spelling id and shape id of every word, and the word offsets of each text.

    A shape encodes the classes of the first, middle and last byte, a length bucket, and whether the word
    repeats the previous word.
    """
    data, text_offsets = flatten_bytes(texts)
    starts, ends, offsets = word_spans(data, text_offsets)
    hashes = hash_spans(data, starts, ends)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    is_run_start = run_start_mask(hashes)
    is_run_start[offsets[offsets < len(hashes)]] = True
    shapes = is_run_start * _LENGTH_CLASS_COUNT + np.minimum(
        (ends - starts + 4) // 6, _LENGTH_CLASS_COUNT - 1
    )
    for positions in (starts, (starts + ends - 1) >> 1, ends - 1):
        shapes = shapes * len(_BYTE_CLASSES) + byte_to_class[data[positions]]
    return (
        hashes.view(np.int64) & _SPELLING_COUNT - 1,
        shapes + _SPELLING_COUNT,
        offsets,
    )
