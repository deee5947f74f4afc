"""Tests that approximate queries and trained models meet their error bounds against exact results and held-out data."""

import random
from collections import defaultdict
from pathlib import Path
from statistics import mean

import pytest

from stewardry.plans.training import (
    learned_column_matcher,
    learned_column_pii_classifier,
)
from stewardry.queries.files import approx_column_profile
from stewardry.queries.operations import approx_run_duration_quantiles
from stewardry.queries.personal_data import sampled_value_scan
from stewardry.queries.schemas import similar_schema_candidates
from tests.support import (
    SOURCE,
    WAREHOUSE,
    assert_same_rows,
    timestamp_at_day,
    run_sql_definition,
    read_json_lines,
    rows_moved,
    collect_dicts,
    run_sql,
    get_shared_tables_dir,
    collect_sorted_tuples,
)


@pytest.fixture(params=["shared", "odd"])
def data_dir(request, odd_dir):
    return get_shared_tables_dir("sf0.01") if request.param == "shared" else odd_dir


def index_by_column(rows):
    return {
        (row["bucket_name"], row["object_key"], row["column_no"]): row for row in rows
    }


def test_profiles_are_exact_except_for_approx_distinct_count(spark, data_dir):
    profiles = index_by_column(collect_dicts(approx_column_profile(spark, data_dir)))
    exact_profiles = index_by_column(
        run_sql_definition("exact_column_profile", data_dir)
    )
    within_tolerance = []
    for key, profile in profiles.items():
        approx_count = profile.pop("approx_distinct")
        exact_count = exact_profiles[key].pop("distinct_count")
        assert min(1, exact_count) <= approx_count <= profile["value_count"]
        within_tolerance.append(
            abs(approx_count - exact_count) <= max(2, exact_count / 10)
        )
    assert profiles == exact_profiles
    assert mean(within_tolerance) >= 0.99


def test_sampled_shares_are_exact_for_small_files_and_within_tolerance_for_large_files(
    spark, data_dir
):
    sampled = index_by_column(collect_dicts(sampled_value_scan(spark, data_dir)))
    profiles = index_by_column(run_sql_definition("exact_column_profile", data_dir))
    assert sampled.keys() == profiles.keys()
    for key, counts in index_by_column(
        run_sql_definition("column_value_scan", data_dir)
    ).items():
        value_count = counts["value_count"]
        row_count = counts["value_count"] + profiles[key]["missing_count"]
        assert sampled[key]["sample_rows"] == min(row_count, 200)
        for pii_type in ("email", "phone", "financial"):
            share = sampled[key][f"{pii_type}_share"]
            exact_share = (
                counts[f"{pii_type}_count"] / value_count if value_count else None
            )
            if row_count <= 200:
                assert share == exact_share
            elif value_count * 2 >= row_count:
                assert share == pytest.approx(exact_share, abs=0.15)


def test_sample_spans_entire_file_and_is_deterministic(spark, small):
    # A synthetic email address fills the second half of the file. Data rows alternate with malformed or blank lines.
    small.file(
        "halves.csv",
        "cell",
        *["none", "too,long"] * 1000,
        *["a@example.com", ""] * 1000,
    )
    data_dir = small.write()
    (first,), (second,) = (
        collect_dicts(sampled_value_scan(spark, data_dir)) for _ in range(2)
    )
    assert first == second
    assert (first["sample_rows"], first["email_share"]) == (
        200,
        pytest.approx(0.5, abs=0.15),
    )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    durations = defaultdict(list)
    for row in run_sql(
        "SELECT DISTINCT * FROM run_metrics ORDER BY duration_s", data_dir
    ):
        durations[row["bucket_name"], row["operation_name"]].append(row["duration_s"])
    for row in collect_dicts(approx_run_duration_quantiles(spark, data_dir)):
        group = durations.pop((row["bucket_name"], row["operation_name"]))
        assert (row["operation_count"], row["max_duration"]) == (len(group), group[-1])
        for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            ranks = [rank for rank, value in enumerate(group, 1) if value == row[name]]
            assert (
                min(abs(rank - quantile * len(group)) for rank in ranks)
                <= len(group) / 100 + 1
            )
    assert not durations


def test_schema_candidates_meet_similarity_and_recall_thresholds(spark, data_dir):
    similarities = defaultdict(dict)
    for row in run_sql_definition("schema_similarities", data_dir):
        if row["similarity"] >= 0.6:
            similarities[row["bucket_name"], row["object_key"]][row["asset_id"]] = row[
                "similarity"
            ]
    best_match_count = 0
    for row in collect_dicts(similar_schema_candidates(spark, data_dir)):
        if row["candidate_asset_id"] is not None:
            candidates = similarities[row["bucket_name"], row["object_key"]]
            assert row["similarity"] == candidates[row["candidate_asset_id"]]
            best_match_count += row["similarity"] == max(candidates.values())
    assert best_match_count >= 0.95 * len(similarities) > 0


def test_suggests_smallest_and_oldest_of_near_duplicate_schemas(spark, small):
    common_columns = list("abcdefgh")
    small.table("WIDER", WAREHOUSE, *common_columns, "y", "z")
    for i in range(100):
        small.table(f"COPY{i}", WAREHOUSE, *common_columns, f"TABLE_{i}")
        small.file(f"file{i}.csv", ",".join([*common_columns, f"file {i}", "_"]))
    data_dir = small.write()
    (oldest_table,) = run_sql(
        "SELECT asset_id FROM catalog_assets WHERE asset_name = 'COPY0'", data_dir
    )
    candidates = collect_sorted_tuples(
        similar_schema_candidates(spark, data_dir), "candidate_asset_id", "similarity"
    )
    assert candidates == [(oldest_table["asset_id"], 0.8)] * 100


def test_column_classifier_is_accurate_on_held_out_files(spark, settings):
    rows = collect_dicts(
        learned_column_pii_classifier(spark, get_shared_tables_dir("sf0.01"), settings)
    )
    labelled = [row for row in rows if row["reviewed_label"]]
    held_out = [
        (row["reviewed_label"], row["predicted_label"])
        for row in labelled
        if row["held_out"]
    ]
    assert 0.1 < len(held_out) / len(labelled) < 0.3
    assert mean(label == prediction for label, prediction in held_out) >= 0.88
    assert (
        mean(
            label == prediction for label, prediction in held_out if label != "not_pii"
        )
        >= 0.65
    )
    assert all(0 <= row["confidence"] <= 1 for row in rows)

    metrics = read_json_lines(
        next(Path(settings.output_dir).glob("models/*/held_out_quality"))
    )
    (contact_metrics,) = (row for row in metrics if row["label"] == "contact")
    assert contact_metrics["recall"] == pytest.approx(
        mean(
            label == prediction for label, prediction in held_out if label == "contact"
        )
    )
    assert contact_metrics["precision"] == pytest.approx(
        mean(
            label == prediction
            for label, prediction in held_out
            if prediction == "contact"
        )
    )


def test_column_matcher_is_accurate_on_held_out_tables(spark, settings):
    data_dir = get_shared_tables_dir("sf0.01")
    columns = run_sql("SELECT * FROM catalog_columns", data_dir)
    qn_by_id = {
        row["column_id"]: f"{row['table_qn']}/{row['column_name']}" for row in columns
    }
    edges = {
        (edge["input"], edge["output"])
        for edge in run_sql_definition("lineage_edges", data_dir)
    }
    is_correct = [
        (qn_by_id[row["source_column_id"]], qn_by_id.get(row["predicted_column_id"]))
        in edges
        for row in collect_dicts(learned_column_matcher(spark, data_dir, settings))
        if row["held_out"] and row["has_link"]
    ]
    assert mean(is_correct) >= 0.8
    metrics = read_json_lines(
        next(Path(settings.output_dir).glob("models/*/held_out_quality"))
    )
    assert metrics == [
        {
            "held_out_columns": len(is_correct),
            "accuracy": pytest.approx(mean(is_correct)),
        }
    ]


@pytest.mark.parametrize("job", [learned_column_pii_classifier, learned_column_matcher])
def test_retrained_and_saved_models_reproduce_predictions(spark, settings, job):
    data_dir = get_shared_tables_dir("sf0.001")
    expected = sorted(collect_dicts(job(spark, data_dir, settings)), key=repr)
    (model_dir,) = Path(settings.output_dir, "models").iterdir()
    assert sorted(collect_dicts(job(spark, data_dir)), key=repr) == expected
    assert (
        sorted(
            collect_dicts(job(spark, data_dir, saved_model=str(model_dir))), key=repr
        )
        == expected
    )


def test_models_handle_minimal_training_data(spark, odd_dir):
    predictions_df = learned_column_pii_classifier(spark, odd_dir)
    assert_same_rows(
        collect_dicts(predictions_df.select(predictions_df.columns[:4])),
        run_sql_definition("file_columns", odd_dir),
    )
    assert all(
        row["predicted_label"] and 0 <= row["confidence"] <= 1
        for row in collect_dicts(predictions_df)
    )
    assert {
        row["predicted_column_id"]
        for row in collect_dicts(learned_column_matcher(spark, odd_dir))
    } == {None}


def test_classifier_trained_without_pii_predicts_no_pii(spark, small):
    for i in range(10):
        small.file(f"{i}.csv", "amount", "1")
        column_key = {"bucket_name": "lake", "object_key": f"{i}.csv", "column_no": 1}
        small.add(
            "column_labels",
            labeled_at=timestamp_at_day(1),
            pii_label="not_pii",
            **column_key,
        )
    rows = collect_dicts(learned_column_pii_classifier(spark, small.write()))
    assert {(row["predicted_label"], row["confidence"]) for row in rows} == {
        ("not_pii", 1.0)
    }


def test_labels_are_learned_from_data_and_saved_with_model(spark, small, settings):
    for i in range(150):
        # The diagnoses are synthetic test data.
        small.file(f"{i}.csv", "diagnosis,amount", f"made-up illness {i},{i}")
        for column_no, label in enumerate(["health", "not_pii"], 1):
            column_key = {
                "bucket_name": "lake",
                "object_key": f"{i}.csv",
                "column_no": column_no,
            }
            small.add(
                "column_labels",
                labeled_at=timestamp_at_day(1),
                pii_label=label,
                **column_key,
            )
    data_dir = small.write()
    predictions_df = learned_column_pii_classifier(spark, data_dir, settings)
    (model_dir,) = Path(settings.output_dir, "models").iterdir()
    for result_df in (
        predictions_df,
        learned_column_pii_classifier(spark, data_dir, saved_model=str(model_dir)),
    ):
        label_pairs = set(
            collect_sorted_tuples(
                result_df.filter("held_out"), "reviewed_label", "predicted_label"
            )
        )
        assert label_pairs == {("health", "health"), ("not_pii", "not_pii")}


def test_every_warehouse_column_can_be_linked_and_matched(spark, small):
    column_mapping = {
        "zip": "POSTAL_CODE",
        "dob": "BIRTH_DATE",
        "customer_name": "CUST_NM",
        "email_old": "EMAIL",
    }
    rng = random.Random(1)
    for i in range(60):
        padding_columns = [f"NEW_{position}" for position in range(300 if i < 2 else 2)]
        source_qn = small.table(
            f"T{i}", SOURCE, "email", "unlinked", *rng.sample(list(column_mapping), 4)
        )
        target_qn = small.table(
            f"T{i}",
            WAREHOUSE,
            *padding_columns,
            *rng.sample(list(column_mapping.values()), 4),
        )
        for source_column, target_column in column_mapping.items() if i else ():
            small.process(
                [f"{source_qn}/{source_column}"],
                [f"{target_qn}/{target_column}"],
                type_name="ColumnProcess",
            )
    data_dir = small.write()
    name_by_id = {
        row["column_id"]: row["column_name"]
        for row in run_sql("SELECT * FROM catalog_columns", data_dir)
    }
    rows = collect_dicts(learned_column_matcher(spark, data_dir))
    assert len(rows) == 300 and any(row["held_out"] for row in rows)
    for row in rows:
        name = name_by_id[row["source_column_id"]]
        assert row["has_link"] == (name in column_mapping and row["table_name"] != "T0")
        assert name_by_id.get(row["predicted_column_id"]) == column_mapping.get(name)


def test_schemas_with_common_columns_avoid_all_pairs_comparison(spark, small):
    rng = random.Random(2)
    column_sets = [
        {*"abcdefgh", *(f"v{i}" for i in rng.sample(range(500), 4))}
        for _ in range(2000)
    ]
    for i in range(1000):
        small.file(f"file{i:03}.csv", ",".join(sorted(column_sets[i])))
        small.table(f"TABLE{i}", WAREHOUSE, *sorted(column_sets[1000 + i]))
    data_dir = small.write()
    with rows_moved(spark) as records_per_stage:
        actual = collect_sorted_tuples(
            similar_schema_candidates(spark, data_dir), "object_key", "similarity"
        )
    max_similarities = [
        max(
            len(file_cols & table_cols) / len(file_cols | table_cols)
            for table_cols in column_sets[1000:]
        )
        for file_cols in column_sets[:1000]
    ]
    assert [similarity for _, similarity in actual] == max_similarities
    assert 0 < max(records_per_stage) < 50_000
