"""Force the code paths for large or skewed data on small inputs and compare with brute-force results."""

import random

import pytest
from pyspark.sql import functions as F

from stewardry import Estate, views
from stewardry.cli import discover_commands
from stewardry.operators import file_schema, numbering
from stewardry.operators.fuzzy_match import FuzzyMatch
from stewardry.operators.relational import skew_join
from stewardry.operators.substring import aggregate_containing
from tests.support import (
    assert_same_rows,
    broadcasts_made,
    run_sql_definition,
    collect_dicts,
    get_shared_tables_dir,
    collect_sorted_tuples,
)

QUERIES = {
    name: query
    for name, query in discover_commands().items()
    if ".queries." in query.__module__
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_skew_join_splits_hot_key_with_aggregated_lookup(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(100_000).withColumn(
        "key", F.when(F.col("id") < 100, F.col("id")).otherwise(0)
    )
    lookup_df = spark.range(200).groupBy((F.col("id") % 100).alias("key")).count()
    totals_df = (
        skew_join(skewed_df, lookup_df, ["key"], "left")
        .groupBy("key")
        .agg(F.sum(F.col("id") * F.col("count")))
    )
    assert len(totals_df.collect()) == 100
    assert "skew=true" in plan_of(totals_df)


def test_skew_join_does_not_match_null_keys(spark):
    input_df = spark.createDataFrame([(None,), ("",), ("a",)], "key string")
    joined_df = skew_join(
        input_df, input_df.withColumn("found", F.lit(1)), ["key"], "left"
    )
    assert dict(collect_sorted_tuples(joined_df)) == {None: None, "": 1, "a": 1}


@pytest.mark.parametrize("window_limit", [5, 1000])
def test_row_numbers_are_independent_of_window_limit(spark, configure, window_limit):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = random.Random(2).sample(range(-1000, 1000), 400)
    rows = [
        ("hot" if i < 300 else f"group {i % 30}", value)
        for i, value in enumerate(values)
    ]
    sort_keys = {"up": F.col("value"), "down": F.struct(-F.col("value"))}
    input_df = spark.createDataFrame(rows, "name string, value int")
    numbered_df = numbering.with_row_numbers(input_df, "name", sort_keys, window_limit)

    def compute_rank(name, value, sign):
        return sum(
            other_name == name and sign * other_value <= sign * value
            for other_name, other_value in rows
        )

    assert set(collect_sorted_tuples(numbered_df)) == {
        (*row, compute_rank(*row, 1), compute_rank(*row, -1)) for row in rows
    }


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    id_mappings = [
        dict(
            collect_sorted_tuples(
                spark.range(5000)
                .repartition(num_partitions)
                .withColumn("serial", numbering.surrogate_id(["id"]))
            )
        )
        for num_partitions in (1, 7)
    ]
    assert id_mappings[0] == id_mappings[1]
    assert len(set(id_mappings[0].values())) == 5000
    assert min(id_mappings[0].values()) > 0


def test_substring_join_matches_brute_force(spark):
    rng = random.Random(3)

    def generate_scoped_texts(count, length_limit):
        lengths = rng.choices(range(length_limit), k=count)
        return [
            (rng.randrange(2), "".join(rng.choices("ab😀", [8, 3, 1], k=length)))
            for length in lengths
        ]

    substrings = generate_scoped_texts(300, 13)
    texts = generate_scoped_texts(300, 40)
    matches_df = aggregate_containing(
        spark.createDataFrame(substrings, "scope int, needle string"),
        spark.createDataFrame(texts, "scope int, text string"),
        F.count("*"),
        scope=["scope"],
    )
    expected_counts = {
        (
            scope,
            substring,
            sum(
                text_scope == scope and substring in text for text_scope, text in texts
            ),
        )
        for scope, substring in substrings
    }
    assert collect_sorted_tuples(matches_df) == sorted(
        (row for row in expected_counts if row[2]), key=repr
    )


@pytest.mark.parametrize("list_limit", [0, 7])
def test_wide_table_fuzzy_mapping_matches_reference_sql(spark, odd_dir, list_limit):
    for data_dir in (odd_dir, get_shared_tables_dir("sf0.001")):
        estate = Estate(spark, data_dir)
        pairs_df = FuzzyMatch(
            views.get_matched_objects(estate), estate.columns, list_limit
        ).pairs()
        assert_same_rows(
            collect_dicts(pairs_df),
            run_sql_definition("fuzzy_column_mapping", data_dir),
        )


def test_schema_inference_finds_sample_rows_late_in_file_without_broadcast(
    spark, odd_dir, configure
):
    lines_df = Estate(spark, odd_dir).lines
    expected = collect_dicts(file_schema.infer_file_schemas(lines_df))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_same_rows(
        collect_dicts(file_schema.infer_file_schemas(lines_df, broadcast_bytes=0)),
        expected,
    )
    assert {row["object_key"]: row["sample_rows"] for row in expected}["late.csv"] == 2


@pytest.mark.parametrize("name", QUERIES)
def test_query_plan_has_no_cross_joins_or_python_udfs(spark, odd_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, odd_dir))
    forbidden_operators = (
        "CartesianProduct",
        "NestedLoopJoin",
        "Python",
        "InPandas",
        "InArrow",
    )
    assert [operator for operator in forbidden_operators if operator in plan] == []


def test_header_scan_uses_predicate_pushdown(spark, odd_dir, plan_of):
    assert "EqualTo(line_no,1)" in plan_of(
        QUERIES["rule_classification"](spark, odd_dir)
    )


def test_value_scan_does_not_shuffle_line_text(spark, odd_dir, plan_of):
    plan_nodes = plan_of(QUERIES["column_value_scan"](spark, odd_dir)).split("\n\n")
    shuffles = [
        node for node in plan_nodes if node.split("\n")[0].endswith(") Exchange")
    ]
    assert shuffles and not any("line_text" in node for node in shuffles)


def test_similar_schemas_are_found_without_broadcast(spark, odd_dir):
    with broadcasts_made(spark) as broadcasts:
        assert collect_dicts(
            discover_commands()["similar_schema_candidates"](spark, odd_dir)
        )
    assert not broadcasts


def test_classifications_are_propagated_without_broadcast(spark, odd_dir):
    with broadcasts_made(spark) as broadcasts:
        rows = collect_dicts(
            discover_commands()["classification_propagation"](spark, odd_dir)
        )
    assert_same_rows(rows, run_sql_definition("classification_propagation", odd_dir))
    assert not broadcasts
