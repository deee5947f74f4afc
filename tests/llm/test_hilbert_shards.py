"""Test Hilbert curve indexing, shard boundaries and the file skipping they enable."""

import zlib
from collections import Counter
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stewardry.llm.hilbert_shards import (
    assign_shards,
    hilbert_index,
    shard_bounds,
    write_shards,
)
from stewardry.llm.queries import curve_shards
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import collect_dicts, run_sql, get_shared_tables_dir


def assert_balanced_contiguous_shards(rows, shard_count):
    sizes = Counter(row["shard"] for row in rows)
    counts = [sizes[shard] for shard in range(shard_count)]
    assert max(counts) - min(counts) <= 1
    assignments = sorted(
        (row["shard"], row["slot"], row["curve_index"]) for row in rows
    )
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard, count in enumerate(counts) for slot in range(count)
    ]
    assert all(previous[2] <= current[2] for previous, current in pairwise(assignments))


@pytest.mark.parametrize(("count", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, count, bits):
    cells_df = spark.createDataFrame(list(product(range(1 << bits), repeat=count)))
    path = sorted(
        cells_df.select(
            hilbert_index([cells_df[name] for name in cells_df.columns], bits), "*"
        ).collect()
    )
    assert [step[0] for step in path] == list(range(len(path)))
    assert {
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:], strict=True))
        for prev, curr in pairwise(path)
    } == {1}


def test_filter_on_either_skewed_dimension_skips_most_shards(spark, tmp_path):
    df = spark.range(4096).select(
        F.exp(F.col("id") % 64).alias("x"),
        F.expr("printf('host-%02d', id div 64) AS y"),
    )
    sharded_df = assign_shards(df, ["x", "y"], 16)
    bounds = shard_bounds(sharded_df, ["x", "y"]).collect()
    for name, value in (("x", 1.0), ("y", "host-37")):
        assert (
            sum(shard[name]["min"] <= value <= shard[name]["max"] for shard in bounds)
            == 4
        )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert pq.read_table(tmp_path / "shards" / "shard=5")["slot"].to_pylist() == list(
        range(256)
    )


@pytest.mark.parametrize("count", [0, 3, 203])
def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark, count):
    edge_case_rows = [
        (None, None, None),
        (1, "", float("nan")),
        (1, "x" * 100_000, -1.0),
        *[(2, "hot", 0.5)] * 200,
    ][:count]
    df = with_conflicting_columns(
        spark.createDataFrame(
            edge_case_rows, "doc_id bigint, source string, score double"
        )
    )
    actual = collect_dicts(
        assign_shards(df.withColumn("shard", F.lit("old")), ["source", "score"], 8)
    )
    assert len(actual) == count
    assert_balanced_contiguous_shards(actual, 8)
    if count:
        assert_conflicting_columns_preserved(actual)


def test_shards_shared_documents_evenly_and_preserves_content(spark):
    data_dir = get_shared_tables_dir("sf0.01")
    actual = collect_dicts(curve_shards(spark, data_dir))
    assert_balanced_contiguous_shards(actual, 8)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in run_sql("SELECT * FROM documents", data_dir)
    }
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {
        row["doc_id"]: (row["size"], row["text_crc32"]) for row in actual
    } == expected
