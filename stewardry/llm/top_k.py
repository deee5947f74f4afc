"""Exact maximum inner product search using tiled matrix multiplication, partial selection and a merge tree."""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.llm.arrays import list_array, lengths_to_offsets
from stewardry.sources.scratch import materialize_counting

# Number of top-k lists merged per tree node, and the tile size (queries by candidates) within a task.
FAN_IN = 16
_TILE_QUERIES = 256
_TILE_ROWS = 4096

_NO_MATCH = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max


def quantise(vector: Column, scale: int = 256) -> Column:
    """Quantise each component to ``floor(scale * x)``. Return null if any component is null or non-finite."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_queries: int = 16_384,
    shard_rows: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches
    its own id, and ties go to the smaller id. Rows with a null id, vector or component are dropped. Rows are
    deduplicated by id, keeping the lexicographically greatest vector. Shorter vectors are zero-padded, and
    scores saturate on 64-bit overflow.

    Neither side is broadcast. They are hash-partitioned into blocks of about ``block_queries`` rows and shards
    of about ``shard_rows`` rows, and a task holds one of each at a time. These sizes do not affect the result.
    """
    if min(k, block_queries, shard_rows) < 1:
        raise ValueError("k, block_queries and shard_rows must be positive")
    queries, block_count = _assign_partitions(queries, "block", block_queries)
    vectors, shard_count = _assign_partitions(vectors, "shard", shard_rows)

    def replicate(df: DataFrame, partition_col: str, partition_count: int) -> DataFrame:
        return df.withColumn(
            partition_col, F.explode(F.sequence(F.lit(0), F.lit(partition_count - 1)))
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    # Task cost scales with queries times candidates, so Spark must not coalesce partitions based on byte size.
    task_count = min(block_count * shard_count, 1 << 16)
    sides = [
        replicate(queries, "shard", shard_count),
        replicate(vectors, "block", block_count),
    ]
    blocks, shards = (
        side.repartition(task_count, "block", "shard").groupBy("block", "shard")
        for side in sides
    )
    schema = "query_id bigint, node int, scores array<bigint>, ids array<bigint>"
    shard_results = blocks.cogroup(shards).applyInArrow(search, schema)

    candidates = F.zip_with(
        "scores",
        "ids",
        lambda score, vec_id: F.struct((-score).alias("loss"), vec_id.alias("vec_id")),
    )
    top_k = shard_results.select(
        "query_id", "node", F.sort_array(candidates).alias("best")
    )
    while shard_count > 1:
        by_parent = top_k.groupBy(
            "query_id", F.expr(f"node div {FAN_IN}").alias("node")
        )
        top_k = by_parent.agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best")
        )
        shard_count = ceil(shard_count / FAN_IN)
    hits = top_k.select("query_id", F.posexplode("best").alias("place", "hit"))
    rank = (F.col("place") + 1).alias("rank")
    score = (-F.col("hit.loss")).alias("score")
    return hits.select("query_id", rank, "hit.vec_id", score)


def _assign_partitions(
    df: DataFrame, partition_col: str, target_rows: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated rows with a hash partition id in ``partition_col``, and the partition count."""
    valid_df = df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    by_id = valid_df.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    deduplicated, row_count = materialize_counting(
        by_id.agg(F.max("vector").cast("array<bigint>").alias("vector"))
    )
    partition_count = max(1, ceil(row_count / target_rows))
    return (
        deduplicated.withColumn(
            partition_col,
            F.pmod(F.xxhash64("vec_id"), F.lit(partition_count)).cast("int"),
        ),
        partition_count,
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    queries, candidates = _exact_operands(_to_matrix(block), _to_matrix(shard))
    width = min(k, len(ids))
    scores, result_ids = np.empty((2, len(query_ids), width), np.int64)
    for row_start in range(0, len(query_ids), _TILE_QUERIES):
        rows = slice(row_start, row_start + _TILE_QUERIES)
        best_scores = scores[rows, :0]
        best_ids = result_ids[rows, :0]
        for column_start in range(0, len(ids), _TILE_ROWS):
            columns = slice(column_start, column_start + _TILE_ROWS)
            tile = _saturate_to_int64(queries[rows] @ candidates[columns].T)
            tile[query_ids[rows, None] == ids[columns]] = _NO_MATCH
            tile_scores, tile_ids = _select_top_k(
                tile, np.broadcast_to(ids[columns], tile.shape), k
            )
            best_scores, best_ids = _select_top_k(
                np.hstack([best_scores, tile_scores]),
                np.hstack([best_ids, tile_ids]),
                k,
            )
        scores[rows], result_ids[rows] = best_scores, best_ids
    is_match = scores != _NO_MATCH
    to_list_array = partial(
        list_array, offsets=lengths_to_offsets(is_match.sum(axis=1))
    )
    list_columns = {
        "scores": to_list_array(scores[is_match]),
        "ids": to_list_array(result_ids[is_match]),
    }
    return pa.table({"query_id": query_ids, "node": block["shard"]} | list_columns)


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _exact_operands(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to the fastest dtype that computes their inner products exactly."""
    bound = width = min(left.shape[1], right.shape[1])
    for matrix in (left, right):
        bound *= max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
    dtype_limits = ((1 << 24, np.float32), (1 << 53, np.float64), (1 << 63, np.int64))
    dtype = next((dtype for limit, dtype in dtype_limits if bound < limit), object)
    return left[:, :width].astype(dtype), right[:, :width].astype(dtype)


def _saturate_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(-_MAX_SCORE, _MAX_SCORE) if scores.dtype == object else scores
    ).astype(np.int64)


def _select_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select each row's top ``k`` scores and ids in input order, without sorting. Ties go to the leftmost."""
    if scores.shape[1] <= k:
        return scores, ids
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    rows, columns = np.nonzero(scores >= threshold)
    is_tie = scores[rows, columns] == threshold[rows, 0]
    tie_offsets = lengths_to_offsets(np.bincount(rows[is_tie], minlength=len(scores)))[
        rows
    ]
    remaining_slots = k - np.bincount(rows[~is_tie], minlength=len(scores))[rows]
    is_selected = ~is_tie | (np.cumsum(is_tie) - tie_offsets <= remaining_slots)
    indices = rows[is_selected], columns[is_selected]
    return scores[indices].reshape(-1, k), ids[indices].reshape(-1, k)
