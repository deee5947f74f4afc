"""Test the jobs' persisted tables, reports and idempotency."""

import csv
import json
from dataclasses import replace
from pathlib import Path

import pytest

from stewardry import Estate
from stewardry.plans import cataloging, classifying, documenting, lineage, reports
from stewardry.queries.tags import compliance_tag_assignment
from tests.support import (
    SOURCE,
    WAREHOUSE,
    assert_same_rows,
    timestamp_at_day,
    read_json_lines,
    path_of,
    collect_dicts,
    collect_sorted_tuples,
)


@pytest.fixture
def run(spark, odd_dir, settings):
    return lambda job, **overrides: collect_dicts(
        job(spark, odd_dir, replace(settings, **overrides))
    )


@pytest.fixture
def estate(spark, odd_dir, settings):
    """Return the edge-case estate, including any job output written during the test."""
    return Estate(spark, odd_dir, settings)


@pytest.fixture
def given(spark, odd_dir):
    """Return the edge-case estate in its initial state, without any job output."""
    return Estate(spark, odd_dir)


def index_assets_by_name(assets_df):
    return {row["qualified_name"]: row for row in collect_dicts(assets_df)}


def get_changed_columns(before_df, after_df):
    """Return the names of columns that changed in any row, using the first column as the key."""
    after_by_key = {next(iter(row.values())): row for row in collect_dicts(after_df)}
    return {
        name
        for row in collect_dicts(before_df)
        for name in row
        if row[name] != after_by_key[next(iter(row.values()))][name]
    }


def get_report_dir(settings, name):
    return Path(settings.output_dir, "reports", f"{name}_20250701_000000")


CLASSIFICATION_COLUMNS = {
    "pii_metadata",
    "cia_rating",
    "classification_confidence",
    "classified_at",
}


@pytest.mark.parametrize(
    ("job", "table", "touched"),
    [
        (cataloging.catalog_sync, "catalog_assets", set()),
        (
            classifying.insight_write_back,
            "catalog_assets",
            {"description", "user_description", "tag_names"},
        ),
        (
            classifying.table_classification_metadata,
            "catalog_assets",
            CLASSIFICATION_COLUMNS,
        ),
        (
            classifying.classification_propagation,
            "catalog_assets",
            CLASSIFICATION_COLUMNS,
        ),
        (
            documenting.asset_documentation_save,
            "catalog_assets",
            {"description", "user_description", "readme"},
        ),
        (
            documenting.documentation_run,
            "catalog_assets",
            {"description", "user_description", "readme"},
        ),
        (documenting.documentation_run, "catalog_columns", {"user_description"}),
        (documenting.column_description_save, "catalog_columns", {"user_description"}),
        (documenting.missing_description_fill, "catalog_columns", {"user_description"}),
        (
            documenting.column_description_repair,
            "catalog_columns",
            {"user_description"},
        ),
    ],
)
def test_job_updates_only_expected_columns_and_is_idempotent(
    run, given, estate, job, table, touched
):
    run(job)
    first_run_df = estate.stored(table)
    assert get_changed_columns(given.read(table), first_run_df) == touched
    run(job, now=timestamp_at_day(300))
    assert_same_rows(collect_dicts(estate.stored(table)), collect_dicts(first_run_df))


def test_sync_creates_each_missing_bucket_and_object_once(run, given, estate):
    created_objects = {
        row["qualified_name"]: row
        for row in run(cataloging.catalog_sync)
        if row["action"] == "created"
    }
    new_assets = index_assets_by_name(
        estate.assets.join(given.assets, "asset_id", "left_anti")
    )
    buckets = sorted(
        asset["asset_name"]
        for asset in new_assets.values()
        if asset["type_name"] == "S3Bucket"
    )
    assert buckets == ["lake-main", "other-main", "third-main"]
    assert all(
        new_assets[name]["description"] == row["description"]
        for name, row in created_objects.items()
    )
    assert estate.assets.select(
        "asset_id"
    ).distinct().count() == given.assets.count() + len(created_objects) + len(buckets)
    assert {row["action"] for row in run(cataloging.catalog_sync)} == {"existing"}


def test_discovery_advances_watermarks_of_listed_buckets(run, estate):
    assert run(cataloging.incremental_discovery)
    now = "2025-07-01T00:00:00"
    assert dict(collect_sorted_tuples(estate.stored("scan_state"))) == {
        "lake": now,
        "other": now,
        "third": now,
        "gone": None,
    }
    assert run(cataloging.incremental_discovery) == []


def test_discovery_does_not_advance_watermarks_on_write_failure(
    run, estate, monkeypatch
):
    original_store = Estate.store

    def fail_on_changed_objects(self, table, rows):
        if table == "changed_objects":
            raise OSError("disk full")
        return original_store(self, table, rows)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Estate, "store", fail_on_changed_objects)
        run(cataloging.incremental_discovery)
    assert estate.stored("scan_state") is None
    assert run(cataloging.incremental_discovery)


def test_invalid_lines_are_quarantined_with_reason(run, estate):
    run(cataloging.csv_line_validation)
    quarantined_df = estate.stored("quarantined_lines").filter(
        "object_key = 'people.csv'"
    )
    assert collect_sorted_tuples(quarantined_df, "line_no", "reason") == [
        (4, "undecodable"),
        (5, "broken"),
        (6, "long"),
        (7, "broken"),
    ]


def test_rebuild_links_column_processes_to_parent_and_is_idempotent(
    run, estate, settings
):
    first_run_rows = run(lineage.lineage_rebuild)
    first_run_processes = collect_dicts(estate.processes)
    processes_by_id = {
        process["process_id"]: process for process in first_run_processes
    }
    type_and_connection = ("ColumnProcess", settings.lineage_connection)
    column_processes = [
        process
        for process in first_run_processes
        if (process["type_name"], process["connection_qn"]) == type_and_connection
    ]
    assert len(processes_by_id) == len(first_run_processes)
    assert {
        processes_by_id[process["parent_id"]]["process_name"]
        for process in column_processes
    } == {"ETL: PEOPLE → PEOPLE"}
    assert [process["status"] for process in first_run_processes].count("DELETED") == 1
    assert collect_sorted_tuples(estate.stored("lineage_removals")) == [(5,)]
    assert ("lake", "orders.csv", "ORDERS", "no_warehouse") in collect_sorted_tuples(
        estate.stored("lineage_skipped_objects")
    )

    assert_same_rows(run(lineage.lineage_rebuild), first_run_rows)
    assert_same_rows(collect_dicts(estate.processes), first_run_processes)


def test_insight_write_back_appends_to_existing_tags(run, estate):
    updates = {
        row["qualified_name"]: row for row in run(classifying.insight_write_back)
    }
    assets = index_assets_by_name(estate.assets)
    assert all(
        assets[name]["user_description"] == row["user_description"]
        for name, row in updates.items()
    )
    existing_tags = ["indonesia_pp71", None, "hr_restricted", "pii"]
    new_tags = ["PII", "PDPA", "GDPR", "Customer Data", "Sensitive"]
    assert assets[path_of("people.csv")]["tag_names"] == existing_tags + new_tags


def test_keyword_tags_can_replace_rule_tags_as_fallback(run):
    rows = run(compliance_tag_assignment, fallback_tags="keywords")
    tags = {
        row["object_key"]: (row["tag_source"], row["catalog_tags"])
        for row in rows
        if row["bucket_name"] == "lake"
    }
    assert tags["Indonesia.csv"] == ("keywords", "Sensitive, PII")
    assert tags["people.2025-01.csv"] == ("model", "")


def test_unclassified_objects_are_reported(run, estate):
    run(classifying.model_classification)
    outcomes = dict(
        collect_sorted_tuples(
            estate.stored("unclassified_objects"), "object_key", "outcome"
        )
    )
    assert (outcomes["late.csv"], outcomes["broken.csv"]) == ("no_json", "no_columns")


def test_propagation_stores_selected_classification_and_reports_missing_neighbors(
    run, estate
):
    run(classifying.classification_propagation)
    assert (
        index_assets_by_name(estate.assets)[f"{WAREHOUSE}/PEOPLE"]["pii_metadata"][
            "pii_types"
        ]
        == "name, address, id"
    )
    assert collect_sorted_tuples(
        estate.stored("propagation_failures"), "neighbor_qn"
    ) == [("deleted/PEOPLE",), ("unknown",)]


def test_propagation_can_prioritize_most_sensitive_origin(run):
    def find_underclassified_assets(strategy):
        rows = run(classifying.classification_propagation, winning_origin=strategy)
        return [
            row["asset_id"]
            for row in rows
            if row["sensitivity_level"] != row["max_sensitivity"]
        ]

    assert find_underclassified_assets("last")
    assert not find_underclassified_assets("most_sensitive")


def test_inventory_includes_stored_table_classifications(run):
    def count_biometric_assets():
        return {
            row["item"]: row["asset_count"]
            for row in run(reports.inventory_report_json)
        }["biometric"]

    assert count_biometric_assets() == 0
    run(classifying.table_classification_metadata)
    # The only biometric table is counted twice because its connection name matches both databases.
    assert count_biometric_assets() == 2


def test_json_inventory_includes_all_sections_and_timestamp(run, settings):
    counts = {
        row["item"]: row["asset_count"] for row in run(reports.inventory_report_json)
    }
    report_dir = get_report_dir(settings, "pii_inventory")
    (report,) = read_json_lines(report_dir / "counts")
    assert report["generated_at"] == "2025-07-01T00:00:00+00:00"
    assert (report["summary"] | report["by_pii_type"]).items() <= counts.items()
    assert report["by_source"]["s3"]["total"] == counts["s3_total"]
    assert (
        len(read_json_lines(report_dir / "sensitive_assets"))
        == counts["assets_with_pii"]
    )


def test_csv_inventory_round_trips_through_standard_library_reader(run, settings):
    def read_section(name):
        part_files = get_report_dir(settings, "pii_inventory").glob(f"{name}/*.csv")
        return [
            row
            for path in part_files
            for row in csv.DictReader(path.read_text(encoding="utf-8").splitlines(True))
        ]

    rows = run(reports.inventory_report_csv)
    expected = [
        {name: "" if value is None else str(value) for name, value in row.items()}
        for row in rows
    ]
    assert_same_rows(read_section("sensitive_assets"), expected)
    assert read_section("summary")[0]["generated_at"] == "2025-07-01T00:00:00+00:00"
    assert (len(read_section("by_source")), len(read_section("by_pii_type"))) == (3, 8)


def test_schema_report_summary_includes_connections_and_table_count(run, settings):
    tables = run(reports.schema_comparison_report)
    assert json.loads(
        (get_report_dir(settings, "schema_comparison") / "summary.json").read_text()
    ) == {
        "generated_at": "2025-07-01T00:00:00+00:00",
        "source_connection": SOURCE,
        "warehouse_connection": WAREHOUSE,
        "tables_analyzed": len(tables),
    }


def test_save_jobs_report_unapplied_edits(run, estate):
    run(documenting.column_description_save)
    assert collect_sorted_tuples(
        estate.stored("column_edit_summary"), "updated_columns", "edits_not_applied"
    ) == [(1, 5)]
    run(documenting.asset_documentation_save)
    reasons = collect_sorted_tuples(estate.stored("rejected_asset_edits"), "reason")
    assert reasons == [("empty_description",), ("no_asset_name",), ("unknown_asset",)]


def test_missing_description_fill_is_idempotent(run):
    assert "filled" in {
        row["outcome"] for row in run(documenting.missing_description_fill)
    }
    assert "filled" not in {
        row["outcome"] for row in run(documenting.missing_description_fill)
    }


def test_repaired_descriptions_are_exported(run, settings):
    repaired_rows = run(documenting.column_description_repair)
    exported_rows = read_json_lines(get_report_dir(settings, "updated_descriptions"))
    identifiers = {
        "connection": WAREHOUSE,
        "table": "PEOPLE",
        "name": "NOTE",
        "qualified_name": f"{WAREHOUSE}/PEOPLE/NOTE",
    }
    assert len(exported_rows) == len(repaired_rows)
    assert identifiers | {"description": " "} in exported_rows
