"""End-to-end tests for the governance pipeline: persisted output, run options and failure recovery."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from stewardry import Estate, Settings
from stewardry.cli import main
from stewardry.plans import governance
from stewardry.plans.governance import (
    catalog_lineage_run,
    governance_run,
    governance_run_with_model,
)
from stewardry.queries.operations import run_metrics_summary
from stewardry.sources.schemas import SchemaError
from stewardry.streaming.operations import stream_run_metric_windows
from tests.support import (
    SOURCE,
    assert_same_rows,
    timestamp_at_day,
    read_json_lines,
    path_of,
    collect_dicts,
    collect_sorted_tuples,
)

PERSISTED_TABLES = ("catalog_assets", "lineage_processes")


@pytest.fixture(scope="module")
def unbroken(spark, odd_dir, tmp_path_factory):
    """Return the counters and resulting estate from an uninterrupted run on the edge-case dataset."""
    settings = Settings(output_dir=str(tmp_path_factory.mktemp("unbroken")))
    return collect_dicts(governance_run(spark, odd_dir, settings)), Estate(
        spark, odd_dir, settings
    )


def read_run_files(settings, pattern):
    return [
        json.loads(path.read_text())
        for path in sorted(Path(settings.output_dir).glob(f"runs/*/{pattern}"))
    ]


def index_assets_by_name(estate):
    return {row["qualified_name"]: row for row in collect_dicts(estate.assets)}


def test_each_phase_uses_output_of_previous_phases(unbroken):
    _, estate = unbroken
    assets = index_assets_by_name(estate)
    created_asset = assets[path_of("people.2025-01.csv")]
    assert created_asset["pii_metadata"] == {
        "has_pii": "Yes",
        "pii_types": "id, financial, health",
        "sensitivity_level": "Restricted",
        "sensitive_columns": "id, diagnosis, card",
    }
    assert created_asset["tag_names"] == ["PDPA", "Sensitive", "Financial", "PII"]
    # Only the rebuilt lineage links the source table to the object in the last bucket.
    assert assets[f"{SOURCE}/PEOPLE"]["pii_metadata"]["pii_types"] == "id"
    (inventory,) = read_json_lines(
        next(Path(estate.settings.output_dir).glob("reports/*/counts"))
    )
    assert inventory["by_pii_type"]["health"] == 1


def test_run_result_includes_counters_and_phase_durations(unbroken):
    bucket_counters, estate = unbroken
    (result,) = read_run_files(estate.settings, "result.json")
    expected_phases = [
        "check",
        "catalog",
        "lineage",
        "classify",
        "propagate",
        "inventory",
        "count",
    ]
    assert result["success"]
    assert [
        phase["name"] for phase in result["phases"] if phase["duration_seconds"] > 0
    ] == expected_phases
    assert result["counters"]["assets_created"] == sum(
        bucket["assets_created"] for bucket in bucket_counters
    )


def test_run_resumed_after_repeated_failures_matches_uninterrupted_run(
    spark, odd_dir, settings, unbroken, monkeypatch
):
    failure_points = [
        ("catalog_assets", "sync"),
        ("lineage_processes", "result"),
        ("catalog_assets", "propagate"),
    ]

    def inject_failures(write_fn):
        def write_then_fail(self, table, rows, step="result", **options):
            write_result = write_fn(self, table, rows, step, **options)
            if (table, step) in failure_points:
                failure_points.remove((table, step))
                raise OSError("stopped")
            return write_result

        return write_then_fail

    monkeypatch.setattr(Estate, "store", inject_failures(Estate.store))
    monkeypatch.setattr(Estate, "amend", inject_failures(Estate.amend))
    while failure_points:
        with pytest.raises(OSError, match="stopped"):
            governance_run(spark, odd_dir, settings)

    expected_counters, expected_estate = unbroken
    assert_same_rows(
        collect_dicts(governance_run(spark, odd_dir, settings)), expected_counters
    )
    for table in PERSISTED_TABLES:
        assert_same_rows(
            collect_dicts(Estate(spark, odd_dir, settings).stored(table)),
            collect_dicts(expected_estate.stored(table)),
        )
    failures = [
        (failure["success"], failure["error"])
        for failure in read_run_files(settings, "failure*")
    ]
    assert failures == [(False, "stopped")] * 3
    assert [
        result["resumed"] for result in read_run_files(settings, "result.json")
    ] == [True]


def test_run_writes_only_changed_assets_and_picks_up_new_input(spark, small, settings):
    def read_asset_names_by_layer():
        layer_dirs = sorted(
            Path(settings.output_dir, "tables/catalog_assets").iterdir()
        )
        return [
            sorted(
                row.asset_name for row in spark.read.parquet(str(layer_dir)).collect()
            )
            for layer_dir in layer_dirs
        ]

    small.file("people.csv", "email")
    small.table("PEOPLE", SOURCE, "email")
    small.table("UNRELATED", SOURCE, "size")
    small.process([path_of("people.csv")], [f"{SOURCE}/PEOPLE"])
    governance_run(spark, small.write(), settings)
    first_run_layers = [["lake-main", "people.csv"], ["people.csv"], ["PEOPLE"]]
    assert read_asset_names_by_layer() == first_run_layers

    small.table("LATER", SOURCE, "size")
    data_dir = small.write()
    governance_run(spark, data_dir, settings)
    assert read_asset_names_by_layer() == [*first_run_layers, [], [], []]
    names = [
        name
        for (name,) in collect_sorted_tuples(
            Estate(spark, data_dir, settings).assets, "asset_name"
        )
    ]
    assert names == ["LATER", "PEOPLE", "UNRELATED", "lake-main", "people.csv"]


def test_invalid_input_schema_fails_before_any_table_is_written(
    spark, tmp_path, settings
):
    spark.range(1).write.parquet(f"{tmp_path}/input/object_listings.parquet")
    with pytest.raises(SchemaError):
        catalog_lineage_run(spark, f"{tmp_path}/input", settings, bucket="lake")
    (failure,) = read_run_files(settings, "failure*")
    assert (failure["error_type"], failure["parameters"]["bucket"]) == (
        "SchemaError",
        "lake",
    )
    assert [path.name for path in Path(settings.output_dir).iterdir()] == ["runs"]


def test_single_bucket_rerun_is_idempotent(spark, odd_dir, settings):
    estate = Estate(spark, odd_dir, settings)
    catalog_lineage_run(spark, odd_dir, settings)
    first_run_tables = {
        table: collect_dicts(estate.stored(table)) for table in PERSISTED_TABLES
    }
    assert {row["classified_at"] for row in first_run_tables["catalog_assets"]} == {
        None
    }

    rerun_df = catalog_lineage_run(spark, odd_dir, settings, bucket="other")
    assert collect_sorted_tuples(rerun_df, "bucket_name", "action") == [
        ("other", "existing")
    ]
    for table in PERSISTED_TABLES:
        assert_same_rows(collect_dicts(estate.stored(table)), first_run_tables[table])


def test_propagation_and_inventory_can_be_skipped(spark, odd_dir, settings):
    bucket_counters_df = governance_run_with_model(
        spark, odd_dir, settings, propagate=False
    )
    assets = index_assets_by_name(Estate(spark, odd_dir, settings))
    assert set(
        collect_sorted_tuples(bucket_counters_df, "propagated_to", "failed")
    ) == {(0, 0)}
    assert assets[path_of("people.csv")]["description"] == "People."
    assert assets[path_of("people.csv")]["pii_metadata"]["pii_types"] == "id, name"
    assert assets[path_of("late.csv")]["classified_at"] is None
    assert assets[f"{SOURCE}/PEOPLE"]["classified_at"] is None
    assert not Path(settings.output_dir, "reports").exists()


def test_dry_run_prints_parameters_and_writes_nothing(spark, odd_dir, settings, capsys):
    main(
        [
            "catalog_lineage_run",
            odd_dir,
            "--output-dir",
            settings.output_dir,
            "--bucket",
            "lake",
            "--dry-run",
        ]
    )
    assert "|bucket|lake|" in capsys.readouterr().out.replace(" ", "")
    assert not Path(settings.output_dir).exists()


def test_cli_saves_results_and_rejects_invalid_settings(
    spark, odd_dir, tmp_path, capsys
):
    main(
        [
            "lineage_neighborhood",
            odd_dir,
            "--lineage-depth",
            "1",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert set(
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/result"), "hops")
    ) == {(1,)}
    with pytest.raises(SystemExit):
        main(["governance_run", odd_dir, "--source-connection", ""])
    assert "missing required settings: source_connection" in capsys.readouterr().err


def test_failed_run_resumes_with_original_timestamp_before_next_run(
    spark, small, settings, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("stopped")

    small.file("old.csv", "a")
    small.metric("s3_discovery", timestamp_at_day(1), 5)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(governance, "rebuild_lineage", raise_os_error)
        catalog_lineage_run(
            spark, small.write(), replace(settings, now=timestamp_at_day(10))
        )
    small.file("new.csv", "a")
    data_dir = small.write()
    next_run_df = catalog_lineage_run(
        spark, data_dir, replace(settings, now=timestamp_at_day(130))
    )
    assert collect_sorted_tuples(next_run_df, "object_key", "action") == [
        ("new.csv", "created"),
        ("old.csv", "existing"),
    ]
    results = [
        (run["parameters"]["now"], run["resumed"])
        for run in read_run_files(settings, "result.json")
    ]
    assert results == [
        (str(timestamp_at_day(10)), True),
        (str(timestamp_at_day(130)), False),
    ]
    assert [
        run["metrics"]["success_rate"] for run in read_run_files(settings, "failure*")
    ] == [50]

    summary_columns = ["operation_name", "total_operations", "failed_operations"]
    expected = [("", 7, 1), ("lineage_building", 3, 1), ("s3_discovery", 4, 0)]
    assert (
        collect_sorted_tuples(
            run_metrics_summary(spark, data_dir, settings), *summary_columns
        )
        == expected
    )
    daily_metrics_df = stream_run_metric_windows(spark, data_dir, settings)
    assert (
        collect_sorted_tuples(
            daily_metrics_df.groupBy(summary_columns[0]).sum(*summary_columns[1:])
        )
        == expected[1:]
    )
