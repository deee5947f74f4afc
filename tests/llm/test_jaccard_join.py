"""Test the Jaccard similarity join against brute-force pairwise set comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from stewardry.llm import jaccard_join
from stewardry.llm.arrays import lengths_to_offsets
from stewardry.llm.incidence import IncidenceMatrix, overlap_counts
from stewardry.llm.jaccard_join import drop_near_duplicates, similar_document_groups
from stewardry.llm.queries import near_duplicate_groups
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    reference_connected_components,
    generate_text,
    split_words,
)
from tests.support import (
    collect_dicts,
    run_sql,
    get_shared_tables_dir,
    collect_sorted_tuples,
)


def brute_force_jaccard_clusters(texts, size, threshold):
    def extract_shingles(text):
        words = split_words((text or "").encode().lower().decode())
        return {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, bool(words)))
        }

    shingle_sets = list(map(extract_shingles, texts))
    min_similarity = Fraction(str(threshold))
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and overlap >= min_similarity * (len(left) + len(right) - overlap)
    ]
    components = reference_connected_components(range(len(shingle_sets)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(shingles), components[doc_id], degrees[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicate_texts():
    rng = random.Random(7)
    texts = [*EDGE_CASE_TEXTS, "ONE", "two\tWORDS", "éè ß İ 😀 中文 x y"]
    for cluster, size in enumerate([2, 3, 5, 15, 17, 60] + [2] * 30):
        base = generate_text(
            cluster, rng.choice([4, 9, 30, 120, 400]), rng.choice([4, 30, 5000])
        )
        texts += [
            replace_random_words(
                base, rng.random(), rng.randrange(len(base) // 150 + 2)
            )
            for _ in range(size)
        ]
    sliding_window_words = generate_text("drift", 400).split(" ")
    texts += [
        " ".join(sliding_window_words[start : start + 100])
        for start in range(0, 200, 2)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("density", [0.002, 0.05, 0.9])
def test_sparse_product_matches_dense_product(density):
    left, right = (
        np.random.default_rng(n_rows).random((n_rows, 700)) < density
        for n_rows in (90, 70)
    )
    sparse = (
        IncidenceMatrix(np.nonzero(dense)[1], lengths_to_offsets(dense.sum(axis=1)))
        for dense in (left, right)
    )
    assert np.array_equal(overlap_counts(*sparse), left.astype(int) @ right.T)


@pytest.mark.parametrize(
    ("size", "threshold", "crowd", "tile_rows"),
    [(3, 0.9, 16, 1024), (5, 0.8, 3, 8), (1, 0.2, 6, 64)],
)
def test_clusters_and_degrees_match_brute_force(
    spark, monkeypatch, size, threshold, crowd, tile_rows
):
    monkeypatch.setattr(jaccard_join, "CROWD", crowd)
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", tile_rows)
    texts = generate_near_duplicate_texts()
    clusters_df = similar_document_groups(
        documents(spark, enumerate(texts)), size, threshold
    )
    assert sorted(clusters_df.collect()) == brute_force_jaccard_clusters(
        texts, size, threshold
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_text = generate_text(1, 150_000)
    texts = [
        "a b c d e f g h i j k l",
        "a b c d e f g h i j k",
        long_text,
        replace_random_words(long_text, 1, 9),
        f"{long_text} {generate_text(2, 30_000)}",
    ]
    clusters_df = similar_document_groups(documents(spark, enumerate(texts)), 3, 0.9)
    assert collect_sorted_tuples(clusters_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 2),
        (4, 4),
    ]


def test_keeps_one_document_per_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (None, text),
        (4, text),
        (4, text),
        (4, other_text),
        (9, replace_random_words(text, 1, 1)),
    ]
    rows += [(None, "alone"), (1, None), (2, "")]
    actual = collect_dicts(
        drop_near_duplicates(corpora.with_conflicting_columns(documents(spark, rows)))
    )
    corpora.assert_conflicting_columns_preserved(actual)
    expected = [(4, text), (4, other_text), (None, "alone"), (1, None), (2, "")]
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(expected)


def test_handles_empty_input(spark):
    assert collect_dicts(similar_document_groups(documents(spark, []))) == []


def test_clusters_match_brute_force_on_shared_documents(spark):
    data_dir = get_shared_tables_dir("sf0.01")
    texts = [
        row["text"]
        for row in run_sql("SELECT text FROM documents ORDER BY doc_id", data_dir)
    ]
    assert sorted(
        near_duplicate_groups(spark, data_dir).collect()
    ) == brute_force_jaccard_clusters(texts, 3, 0.9)
