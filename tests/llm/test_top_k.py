"""Tests for top-k search against a brute-force sort of all scores."""

import math
import random
from operator import mul

import pytest
from pyspark.sql import functions as F

from stewardry.llm.queries import nearest_embeddings
from stewardry.llm.top_k import quantise, top_inner_products
from tests.llm.corpora import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_dicts,
    run_sql,
    get_shared_tables_dir,
)

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        neg_scores = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(neg_scores[:k], 1)
        )


def run_top_k_search(spark, queries, vectors, k, **sizes):
    input_dfs = (
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
        for rows in (queries, vectors)
    )
    return sorted(top_inner_products(*input_dfs, k, **sizes).collect())


@pytest.mark.parametrize(
    ("count", "reach", "sizes"),
    [
        (9000, 1, {}),
        (400, 2, {"block_queries": 5, "shard_rows": 10}),
        (90, 10**5, {}),
        (90, 10**9, {}),
    ],
)
def test_ranking_matches_brute_force_across_ties_tile_sizes_and_dtypes(
    spark, count, reach, sizes
):
    rng = random.Random(count)
    vectors = [
        (vec_id, [rng.randint(-reach, reach) for _ in range(4)])
        for vec_id in range(count)
    ]
    assert run_top_k_search(spark, vectors[::30], vectors, 5, **sizes) == list(
        brute_force_top_k(vectors[::30], vectors, 5)
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [(None, [9]), (1, None), (2, [1, None])]
    vectors = [
        *invalid_vectors,
        (3, [1, 2]),
        (3, [1, 2]),
        (4, [0]),
        (4, [5]),
        (5, []),
        (6, [2**62, 2**62, 1]),
    ]
    expected = [(3, 1, 6, 2**63 - 1), (3, 2, 4, 5), (3, 3, 5, 0)]
    assert run_top_k_search(spark, vectors[:5], vectors, 5, shard_rows=1) == expected


def test_empty_input_or_single_vector_returns_no_neighbors(spark):
    rows = [(0, [1])]
    assert [
        run_top_k_search(spark, *inputs, 5)
        for inputs in (([], rows), (rows, []), (rows, rows))
    ] == [[], [], []]


def test_quantise_rounds_down_and_returns_null_for_non_finite_values(spark):
    vectors = [[0.5, -0.001], [math.nan], [-math.inf], [None, 1.0], None, []]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    assert [row[0] for row in df.select(quantise(F.col("embedding"))).collect()] == [
        [128, -1],
        *[None] * 4,
        [],
    ]


def test_nearest_embeddings_match_brute_force_and_sql_definition(spark):
    data_dir = get_shared_tables_dir("sf0.01")
    rows = run_sql("SELECT vec_id, embedding FROM embeddings ORDER BY vec_id", data_dir)
    vectors = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]]) for row in rows
    ]
    queries = [row for row in vectors if row[0] % 50 == 0]
    actual = collect_dicts(nearest_embeddings(spark, data_dir))
    assert sorted(tuple(row.values()) for row in actual) == list(
        brute_force_top_k(queries, vectors, 5)
    )
    assert_same_rows(actual, run_sql_definition("nearest_embeddings", data_dir))
