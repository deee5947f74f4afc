"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

Intersection sizes are the entries of the document-by-n-gram incidence matrix times its transpose. Nearly all
of them are too small to matter, so documents with identical sets are deduplicated into one row and the
product is computed in two steps:

1. Prefix filtering. Each row is truncated to its rarest columns, keeping enough that similar rows must still
   share several. Prefix overlaps are aggregated in a shuffle, and pairs below the size-based bounds are pruned.
   A *frequent* column, one that occurs in many rows, generates no pairs: its rows are grouped together instead.
2. Verification. The candidates are covered by *blocks* of rows, and each block is multiplied by its transpose
   over all columns, tile by tile. A tile emits link counts and a spanning forest, so no task outputs all pairs.

Column frequency estimates affect only performance, never the result.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.llm.arrays import (
    HASH_MULTIPLIER,
    list_array,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    mix64,
    iter_text_chunks,
)
from stewardry.llm.documents import (
    KEY,
    original_doc_id,
    pack_rows,
    unpack_rows,
    row_text,
)
from stewardry.llm.incidence import (
    IncidenceMatrix,
    component_labels,
    overlap_counts,
    shingle_incidence,
)
from stewardry.llm.totals import aggregate_text_counters
from stewardry.operators.graph import resolve_component_roots
from stewardry.operators.relational import skew_join
from stewardry.sources.scratch import materialize

# The row count above which a column is frequent, and the target rows and nonzeros per tile. None affects results.
CROWD = 16
TILE_ROWS = 1024
TILE_NONZEROS = 1 << 19

_SKETCH_BITS = 22
_GUARANTEED_OVERLAP = 3
_SET_KEY = ["size", "digest", "check"]
_PREFIX_SCHEMA = "doc_id bigint, variant bigint, size bigint, digest bigint, check bigint, rarest array<bigint>"
_TILE_RESULT_SCHEMA = (
    "doc_id bigint, variant bigint, n_links bigint, root_id bigint, root_variant bigint"
)


def similar_document_groups(
    documents: DataFrame, words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every input row.

    A document's shingle set is its distinct n-grams of ``words`` words, with A to Z lowercased; a shorter text
    is a single shingle. Two rows are linked if the Jaccard similarity of their sets is at least ``min_similarity``.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts directly linked rows.
    A null text or one without words has an empty set and no links. Duplicate rows link to each other.
    """
    return _find_similar_groups(pack_rows(documents), words, min_similarity).select(
        original_doc_id(F.col("doc_id")).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        original_doc_id(F.col("root.doc_id")).alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Keep one copy of the first document in each component of ``similar_document_groups``."""
    packed_df = pack_rows(documents)
    groups = _find_similar_groups(packed_df, words, min_similarity)
    root_keys = materialize(groups.filter(F.struct(*KEY) == F.col("root")).select(*KEY))
    numbered_df = packed_df.withColumn(
        "repeat", F.row_number().over(Window.partitionBy(*KEY).orderBy(*KEY))
    )
    return unpack_rows(
        numbered_df.filter(F.col("repeat") == 1).join(root_keys, KEY, "left_semi")
    )


def _find_similar_groups(
    packed_df: DataFrame, words: int, min_similarity: float
) -> DataFrame:
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError("words must be positive, and min_similarity in (0, 1]")
    texts = packed_df.select(*KEY, row_text().alias("text"))
    frequency_sketch = packed_df.sparkSession.sparkContext.broadcast(
        _build_frequency_sketch(texts.select("text"), words)
    )
    extract_prefixes = partial(
        _extract_prefixes, words=words, threshold=threshold, commonness=frequency_sketch
    )
    prefixes = materialize(texts.mapInArrow(extract_prefixes, _PREFIX_SCHEMA))
    deduplicated_df = (
        prefixes.filter(F.col("size") > 0)
        .groupBy(*_SET_KEY)
        .agg(
            F.min(F.struct(*KEY)).alias("name"),
            F.count("*").alias("copies"),
            F.first("rarest").alias("rarest"),
        )
    )
    shingle_sets = materialize(
        deduplicated_df.sortWithinPartitions(*_SET_KEY).withColumn(
            "set_id", F.monotonically_increasing_id()
        )
    )

    block_members = _blocks(_candidate_edges(shingle_sets, threshold)).join(
        shingle_sets.drop("rarest"), "set_id"
    )
    tile_results = materialize(
        _multiply_blocks(materialize(block_members), texts, words, threshold)
    )
    doc_key = F.struct(*KEY)
    root_key = F.struct(
        F.col("root_id").alias("doc_id"), F.col("root_variant").alias("variant")
    )
    roots = resolve_component_roots(
        tile_results.select(
            F.greatest(doc_key, root_key).alias("name"),
            F.least(doc_key, root_key).alias("root"),
        )
    )
    link_counts = tile_results.groupBy(doc_key.alias("name")).agg(
        F.sum("n_links").alias("n_links")
    )
    set_results = (
        shingle_sets.drop("rarest")
        .join(roots, "name", "left")
        .join(link_counts, "name", "left")
    )
    return prefixes.join(set_results, _SET_KEY, "left").select(
        *KEY,
        "size",
        F.coalesce("root", "name", doc_key).alias("root"),
        (F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
    )


def _build_frequency_sketch(texts: DataFrame, words: int) -> np.ndarray:
    """Build an 8 MB sketch of log-scaled n-gram document frequencies, with one cell per hash range."""

    def update_counters(counters: np.ndarray, chunk: pa.Array) -> None:
        np.add.at(counters, _sketch_cells(shingle_incidence(chunk, words).columns), 1)

    counts = aggregate_text_counters(texts, 1 << _SKETCH_BITS, update_counters)
    return (1024 * np.log2(counts + 1, dtype=np.float32)).astype(np.uint16)


def _sketch_cells(columns: np.ndarray) -> np.ndarray:
    return (columns >> np.uint64(64 - _SKETCH_BITS)).view(np.int64)


def _extract_prefixes(
    batches: Iterable[pa.RecordBatch],
    words: int,
    threshold: Fraction,
    commonness: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Yield the size, 128-bit digest and prefix (the ``rarest`` columns) of each document's shingle set.

    The prefix length is the number of columns a similar set may lack, plus the ``_prefix_slack`` of the
    largest such set, plus ``_GUARANTEED_OVERLAP``.
    """
    numerator, denominator = threshold.as_integer_ratio()
    for chunk in iter_text_chunks(batches):
        matrix = shingle_incidence(chunk["text"], words)
        columns, sizes = matrix.columns, matrix.sizes
        scaled_max_missing = sizes * (denominator - numerator)
        prefix_lengths = np.minimum(
            sizes,
            scaled_max_missing // denominator
            + scaled_max_missing // (3 * denominator)
            + _GUARANTEED_OVERLAP,
        )
        sort_keys = (
            row_indices(sizes) << 16 | commonness.value[_sketch_cells(columns)]
        ) << 31 | np.arange(len(columns))
        sort_keys.sort()
        prefix_columns = columns[
            sort_keys[concat_ranges(matrix.offsets[:-1], prefix_lengths)]
            & (1 << 31) - 1
        ]
        digests = {
            name: np.diff(lengths_to_offsets(values.view(np.int64))[matrix.offsets])
            for name, values in (
                ("digest", columns),
                ("check", mix64(columns + HASH_MULTIPLIER)),
            )
        }
        key_fields = {name: chunk[name] for name in KEY} | {"size": sizes} | digests
        yield pa.record_batch(
            key_fields
            | {
                "rarest": list_array(
                    prefix_columns.view(np.int64), lengths_to_offsets(prefix_lengths)
                )
            }
        )


def _prefix_slack(size: Column, threshold: Fraction) -> Column:
    """Return how many of a row's prefix columns can be frequent while the rest still find all its matches."""
    return _truncated_product(size, threshold * (1 - threshold) / 3)


def _truncated_product(value: Column, factor: Fraction) -> Column:
    """Multiply ``value`` by ``factor``, rounding towards zero."""
    return F.call_function("div", value * factor.numerator, F.lit(factor.denominator))


def _candidate_edges(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate edges from ``set_id`` to ``leader``. Any two similar sets are adjacent or share a leader."""
    postings = shingle_sets.select(
        "set_id", "size", F.explode("rarest").alias("column")
    )
    column_stats = postings.groupBy("column").agg(
        F.count("*").alias("height"), F.min("set_id").alias("leader")
    )
    shared_postings = materialize(
        postings.join(materialize(column_stats.filter(F.col("height") > 1)), "column")
    )
    size = F.col("size")
    other_size = F.col("other_size")
    min_size = F.least(size, other_size)
    max_size = F.greatest(size, other_size)

    rare_postings = shared_postings.filter(F.col("height") <= CROWD).select(
        "column", "set_id", "size"
    )
    cooccurrences = rare_postings.join(
        rare_postings.toDF("column", "leader", "other_size"), "column"
    ).filter(
        (F.col("leader") < F.col("set_id"))
        & (min_size * threshold.denominator >= max_size * threshold.numerator)
    )
    # Upper bound on the overlap of similar sets that can fall outside the prefixes or in frequent columns.
    max_uncounted = F.greatest(
        _prefix_slack(max_size, threshold),
        max_size - _truncated_product(max_size, 1 - threshold) - _GUARANTEED_OVERLAP,
    )
    min_overlap = (
        _truncated_product(size + other_size, threshold / (1 + threshold))
        - max_uncounted
    )
    candidate_pairs = (
        cooccurrences.groupBy("set_id", "leader", size, other_size)
        .count()
        .filter(F.col("count") >= min_overlap)
    )

    frequent_by_set = shared_postings.filter(F.col("height") > CROWD).groupBy(
        "set_id", "size"
    )
    frequent_by_set = frequent_by_set.agg(
        F.count("*").alias("count"), F.collect_set("leader").alias("leaders")
    )
    frequent_edges = frequent_by_set.filter(
        F.col("count") > _prefix_slack(size, threshold)
    ).select("set_id", F.explode("leaders"))
    return materialize(candidate_pairs.select("set_id", "leader").union(frequent_edges))


def _blocks(edges: DataFrame) -> DataFrame:
    """Assign candidate sets to ``blocks``. Both ends of an edge go to the block of the leader's own smallest leader."""
    leader_blocks = edges.groupBy(F.col("set_id").alias("leader")).agg(
        F.min("leader").alias("home")
    )
    assignments = skew_join(edges, leader_blocks, ["leader"], "left").select(
        F.coalesce("home", "leader").alias("block"),
        F.explode(F.array("set_id", "leader")).alias("set_id"),
    )
    return assignments.groupBy("set_id").agg(F.collect_set("block").alias("blocks"))


def _multiply_blocks(
    block_members: DataFrame, texts: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Hash-partition each block into strips of rows, and multiply each pair of strips (a tile) within one task."""
    assignments = block_members.select(
        "name.*",
        "set_id",
        "size",
        "copies",
        "blocks",
        F.explode("blocks").alias("block"),
    )
    row_cost = F.least(
        F.greatest(F.col("size") / TILE_NONZEROS, F.lit(1 / TILE_ROWS)), F.lit(1)
    )
    strip_counts = assignments.groupBy("block").agg(
        F.ceil(F.sum(row_cost)).alias("strips")
    )
    assignments = skew_join(
        assignments, materialize(strip_counts), ["block"]
    ).withColumns(
        {
            "strip": F.pmod(F.xxhash64("set_id"), "strips"),
            "earlier": F.filter("blocks", lambda block: block < F.col("block")),
        }
    )
    replicated_df = assignments.join(texts, KEY).withColumn(
        "facing", F.explode(F.sequence(F.lit(0), F.col("strips") - 1))
    )
    tiled_df = replicated_df.withColumns(
        {"left": F.least("strip", "facing"), "right": F.greatest("strip", "facing")}
    )
    tile_key = ["block", "left", "right"]
    row_number = F.row_number().over(
        Window.partitionBy(*tile_key, "set_id").orderBy("set_id")
    )
    tiled_df = (
        tiled_df.repartition(*tile_key)
        .withColumn("repeat", row_number)
        .filter(F.col("repeat") == 1)
    )

    def multiply_tile(tile: pa.Table) -> pa.Table:
        return _compute_tile_links(tile, words, threshold)

    tiled_df = tiled_df.select(*tile_key, "strip", *KEY, "copies", "earlier", "text")
    return tiled_df.groupBy(*tile_key).applyInArrow(multiply_tile, _TILE_RESULT_SCHEMA)


def _compute_tile_links(tile: pa.Table, words: int, threshold: Fraction) -> pa.Table:
    """Return each linked row with its link count and component root within the tile."""
    strip_ids = tile["strip"].to_numpy()
    left_indices, right_indices = (
        np.flatnonzero(strip_ids == tile[side][0].as_py()) for side in ("left", "right")
    )
    src = dst = np.zeros(0, np.int64)
    if len(left_indices) and len(right_indices):
        is_diagonal = left_indices[0] == right_indices[0]
        left_matrices = _build_incidence_matrices(tile.take(left_indices), words)
        right_matrices = (
            left_matrices
            if is_diagonal
            else _build_incidence_matrices(tile.take(right_indices), words)
        )
        overlap = overlap_counts(left_matrices[0], right_matrices[0])
        union = np.add.outer(left_matrices[0].sizes, right_matrices[0].sizes) - overlap
        is_linked = overlap * threshold.denominator >= union * threshold.numerator
        # Two rows may share several blocks. Count their link only in the first one.
        if len(left_matrices[1].columns) and len(right_matrices[1].columns):
            is_linked &= overlap_counts(left_matrices[1], right_matrices[1]) == 0
        src, dst = np.nonzero(np.triu(is_linked, 1) if is_diagonal else is_linked)
        src, dst = left_indices[src], right_indices[dst]

    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, src, copies[dst])
    np.add.at(n_links, dst, copies[src])
    linked_indices = np.flatnonzero(n_links)
    roots = component_labels(src, dst, len(tile))[linked_indices]
    doc_id, variant = (tile[name].to_numpy() for name in KEY)
    columns = [
        doc_id[linked_indices],
        variant[linked_indices],
        n_links[linked_indices],
        doc_id[roots],
        variant[roots],
    ]
    return pa.table(columns, names=[*KEY, "n_links", "root_id", "root_variant"])


def _build_incidence_matrices(
    rows: pa.Table, words: int
) -> tuple[IncidenceMatrix, IncidenceMatrix]:
    """Build the row-by-n-gram and row-by-earlier-block incidence matrices."""
    earlier_blocks = rows["earlier"].combine_chunks()
    block_matrix = IncidenceMatrix(
        earlier_blocks.flatten().to_numpy(),
        lengths_to_offsets(earlier_blocks.value_lengths().to_numpy()),
    )
    return shingle_incidence(rows["text"].combine_chunks(), words), block_matrix
