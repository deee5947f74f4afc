"""Tests each rule against hand-computed results for a small estate. All people, values and responses are synthetic."""

from collections import Counter

import pytest

from stewardry.cli import discover_commands
from tests.odd_estate import build_pii_response
from tests.support import (
    SOURCE,
    WAREHOUSE,
    EstateBuilder,
    timestamp_at_day,
    path_of,
    collect_sorted_tuples,
)

DERIVED = "default/postgres/1700000101"
NOW_MS = 1_751_328_000_000
PG = f"{SOURCE}/USERS"
SF = f"{WAREHOUSE}/USERS"
FILE = path_of("users.csv")


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    estate = EstateBuilder(tmp_path_factory.mktemp("worked"))
    estate.file(
        "users.csv",
        "Id,Email,age",
        *(f"{n},u{n}@example.com,3{n}" for n in range(5)),
        "5,NA,",
    )
    estate.file("Indonesia.csv", "note", "x")
    estate.file("log.csv", '"broken')

    recorded_schema = "Schema: 5 columns - id (object); EMAIL (unknown); margin (float64); fax (object)"
    estate.object_asset("users.csv", asset_id=101, qualified_name="old/users")
    estate.object_asset(
        "users.csv", asset_id=102, description=recorded_schema, owner_groups=["data"]
    )
    estate.object_asset(
        "Indonesia.csv",
        asset_id=103,
        status="DELETED",
        description="Columns: note, gone",
    )
    estate.object_asset("2024/indonesia.csv", asset_id=104)
    stored_pii = {
        "has_pii": "Yes",
        "pii_types": " EMAIL",
        "sensitivity_level": "Medium",
    }
    estate.table(
        "USERS",
        SOURCE,
        asset_id=110,
        pii_metadata=stored_pii,
        tag_names=["singapore_pdpa", "pdpa"],
        readme="r",
    )
    estate.table(
        "USERS",
        WAREHOUSE,
        asset_id=111,
        description="generated",
        user_description="written",
    )
    estate.table("USERS", WAREHOUSE, asset_id=112, qualified_name="newer/USERS")
    estate.table("LOG", SOURCE, asset_id=113)
    estate.asset("board", "Dashboard", asset_id=120)
    estate.asset("Net", "GlossaryTerm", asset_id=130, category_qn="")
    estate.asset("Money", "GlossaryCategory", asset_id=131, readme="kept")
    for column_id, name in enumerate(["id", "email", "age"], 201):
        estate.column(
            PG, name, column_id=column_id, description="Key." if name == "id" else None
        )
    estate.column(PG, "fax", column_id=204, status="DELETED")
    for column_id, name in enumerate(["ID", "EMAIL", "SRC_MARGIN"], 211):
        estate.column(SF, name, column_id=column_id, description="Loaded.")
    estate.column("mart", "login", column_id=220)

    estate.process(
        [PG],
        [FILE],
        process_id=301,
        connection_qn=DERIVED,
        process_name="Extract: x",
        create_time_ms=0,
    )
    estate.process(
        [PG], [FILE], process_id=302, connection_qn=DERIVED, create_time_ms=NOW_MS
    )
    estate.process([FILE], [SF, "ghost"], process_id=303)
    for process_id, (input_qn, output_qn, age_ms) in enumerate(
        [(SF, "board", 299_500), (PG, "board", 300_000)], 304
    ):
        fields = {
            "connection_qn": DERIVED,
            "process_name": "ETL: y",
            "create_time_ms": NOW_MS - age_ms,
        }
        estate.process([input_qn], [output_qn], process_id=process_id, **fields)
    column_edges = [
        (f"{PG}/fax", f"{SF}/SRC_MARGIN"),
        (f"{SF}/SRC_MARGIN", "mart/login"),
        (f"{SF}/EMAIL", "mart/login"),
    ]
    for process_id, (input_qn, output_qn) in enumerate(column_edges, 310):
        estate.process(
            [input_qn], [output_qn], process_id=process_id, type_name="ColumnProcess"
        )

    pii_response = build_pii_response(
        ("Email", "contact", True), ("age", "other", True), ("Id", "id", "true")
    )
    estate.response("pii", FILE, f"Sure: {pii_response}")
    estate.response("asset_description", PG, " Drafted. ")
    estate.response("glossary_readme", "Net", "# Net")
    estate.response(
        "column_descriptions",
        PG,
        '```json\n{"email": "Old.", "email": "Address.", "age": 1}\n```',
    )
    estate.response("column_descriptions", FILE, '{"age": "Years.", "Id": " "}')
    estate.response("column_descriptions", "mart", "{'login': 'x'}")
    estate.edit(PG, "age", "Edited.")
    estate.edit("Money", None, "", edit_kind="readme")
    requests = [
        ("details", "s3", FILE),
        ("details", None, SF),
        ("details", "s3", SF),
        ("details", "table", ""),
    ]
    requests += [("search", None, "a/USERS"), ("search", None, "%")]
    for request_id, (request_kind, asset_type, asset_qn) in enumerate(requests, 401):
        fields = {
            "request_kind": request_kind,
            "asset_type": asset_type,
            "asset_qn": asset_qn,
        }
        estate.add(
            "lookup_requests",
            request_id=request_id,
            requested_at=timestamp_at_day(1),
            **fields,
        )
    estate.add(
        "documents", doc_id=1, text="a@example.com, b@example.com or (555) 010-0199"
    )
    return estate.write()


# Maps each entry point to the subset of columns to compare and all expected rows.
EXPECTED = {
    "tiered_asset_lookup": (
        "object_key tier asset_id",
        [("users.csv", 1, 101), ("Indonesia.csv", 4, 104), ("log.csv", None, None)],
    ),
    "asset_detail_lookup": (
        "request_id outcome asset_id owner_groups",
        [
            (401, "found", 102, "data"),
            (402, "found", 111, ""),
            (403, "not_found", None, None),
        ]
        + [(404, "invalid", None, None)],
    ),
    "asset_name_search": (
        "search_term match_count first_asset_id",
        [("users", 2, 101), ("%", 0, None)],
    ),
    "orphaned_object_assets": (
        "asset_id reason superseded_by",
        [(101, "superseded", 102), (104, "not_listed", None)],
    ),
    "glossary_listing": (
        "asset_id item_type uncategorized",
        [(130, "term", True), (131, "category", False)],
    ),
    "source_table_listing": (
        "asset_id description has_readme",
        [(110, "", True), (111, "written", False), (112, "", False), (113, "", False)],
    ),
    "documentation_coverage": (
        "connection_name asset_count owned_assets column_coverage",
        [("", 3, 1, None), (SOURCE, 2, 0, 100 / 3), (WAREHOUSE, 2, 0, 100)],
    ),
    "object_schema_summary": (
        "object_key sample_rows short_description",
        [
            ("users.csv", 5, "Columns: Id, Email, age"),
            ("Indonesia.csv", 1, "Columns: note"),
        ]
        + [("log.csv", 0, "Data for table LOG")],
    ),
    "recorded_schema_parse": (
        "asset_id entry_no column_name column_type",
        [
            (102, 1, "id", "object"),
            (102, 2, "EMAIL", "unknown"),
            (102, 3, "margin", "float64"),
        ]
        + [
            (102, 4, "fax", "object"),
            (103, 1, "note", "unknown"),
            (103, 2, "gone", "unknown"),
        ],
    ),
    "full_file_type_check": (
        "column_name sample_type full_type missing_count",
        [("age", "int64", "float64", 1)],
    ),
    "schema_drift_detection": (
        "column_key change_kind current_type",
        [("id", "retyped", "int64"), ("age", "added", "int64")]
        + [(name, "removed", None) for name in ("margin", "fax", "gone")],
    ),
    "schema_drift_impact": (
        "column_key match_kind warehouse_column dependant_columns dependant_tables",
        [("id", "exact", "ID", 0, 0), ("margin", "similar", "SRC_MARGIN", 1, 1)]
        + [("fax", "no_column", None, 0, 0), ("gone", "no_table", None, 0, 0)],
    ),
    "lineage_table_match": (
        "table_name warehouse_qn outcome",
        [
            ("USERS", SF, "matched"),
            ("INDONESIA", None, "no_tables"),
            ("LOG", None, "no_warehouse"),
        ],
    ),
    "table_lineage_processes": (
        "process_name input_qn output_qn source_url",
        [
            ("ETL: USERS → USERS", PG, SF, None),
            ("Load: users.csv → USERS", FILE, SF, None),
        ]
        + [("Extract: USERS → users.csv", PG, FILE, "s3://lake/users.csv")],
    ),
    "end_to_end_column_map": (
        "source_column file_column warehouse_column",
        [
            ("id", "Id", "ID"),
            ("email", "Email", "EMAIL"),
            ("age", "age", "❌ No mapping"),
        ],
    ),
    "column_lineage_processes": (
        "source_column_id process_name output_qn parent_name",
        [(201, "id → ID", f"{SF}/ID", "ETL: USERS → USERS")]
        + [(202, "email → EMAIL", f"{SF}/EMAIL", "ETL: USERS → USERS")],
    ),
    "schema_column_diff": (
        "column_key presence",
        [
            ("id", "both"),
            ("email", "both"),
            ("age", "source_only"),
            ("src_margin", "warehouse_only"),
        ],
    ),
    "mapping_match_statistics": (
        "exact_count file_only_count table_only_count match_percentage",
        [(2, 1, 1, 200 / 3)],
    ),
    "lineage_rebuild_preview": (
        "input_list output_list change_kind",
        [
            (PG, FILE, "merged"),
            (SF, "board", "removed"),
            (PG, "board", "removed"),
            (PG, SF, "added"),
        ]
        + [
            (FILE, SF, "added"),
            (f"{PG}/id", f"{SF}/ID", "added"),
            (f"{PG}/email", f"{SF}/EMAIL", "added"),
        ],
    ),
    "dangling_lineage_references": (
        "process_id side reason",
        [(303, "output", "unknown"), (310, "input", "inactive")],
    ),
    "process_deletion_batches": (
        "connection_qn process_count last_process_id",
        [(DERIVED, 4, 305), ("other", 4, 312)],
    ),
    "recent_process_recovery": ("process_id age_seconds", [(301, None), (304, 299.5)]),
    "propagation_counters": (
        "object_key upstream_count downstream_count failed",
        [("users.csv", 1, 2, 1)],
    ),
    "transitive_sensitivity": (
        "asset_id effective_level origin_asset_id",
        [
            (110, "Medium", None),
            *((downstream_id, "Medium", 110) for downstream_id in (102, 111, 120)),
        ]
        + [(asset_id, "Low", None) for asset_id in (101, 104, 112, 113, 130, 131)],
    ),
    "dashboard_source_trace": (
        "dashboard_id source_asset_id hops via_object",
        [(120, 110, 1, True)],
    ),
    "column_pii_propagation": (
        "column_id own_types inherited_types",
        [(220, "", "email")],
    ),
    "dropped_column_impact": (
        "dropped_column_id affected_column_id hops",
        [(204, 213, 1), (204, 220, 2)],
    ),
    "column_pii_types": (
        "column_name pii_types",
        [("Id", "id"), ("Email", "email"), ("age", ""), ("note", "")],
    ),
    "understated_classifications": (
        "asset_id stored_level rule_level unlisted_types",
        [(110, "Medium", "High", "id")],
    ),
    "free_text_pii_scan": (
        "source_table email_count phone_count financial_count",
        [("documents", 2, 1, 0)],
    ),
    "model_column_verdicts": (
        "column_name counts_as_pii",
        [("Email", True), ("age", True), ("Id", False)],
    ),
    "rule_model_agreement": (
        "column_key rule_only_count model_only_count agreement",
        [("id", 1, 0, 0), ("email", 0, 0, 1), ("age", 0, 1, 0)],
    ),
    "rule_compliance_tags": (
        "tag_no tag_id",
        [(1, "singapore_pdpa"), (2, "indonesia_pp71")],
    ),
    "model_compliance_tags": (
        "object_key tag_list",
        [("users.csv", "PII, PDPA, Sensitive")],
    ),
    "keyword_compliance_tags": (
        "object_key tag_list",
        [
            ("users.csv", "singapore_pdpa, indonesia_pp71"),
            ("Indonesia.csv", "indonesia_pp71"),
            ("log.csv", ""),
        ],
    ),
    "tag_normalization": (
        "asset_id tag_no tag_name",
        [(110, 1, "PDPA"), (110, 2, "PII")],
    ),
    "compliance_tag_gaps": ("asset_id missing_tag", [(110, "Sensitive")]),
    "column_description_parse": (
        "table_qn column_name description",
        [
            (PG, "email", "Address."),
            (PG, "age", None),
            (FILE, "age", "Years."),
            (FILE, "Id", " "),
        ]
        + [("mart", "login", "Error during AI generation")],
    ),
    "file_column_descriptions": (
        "column_name origin description",
        [
            ("Id", "source", "Key."),
            ("Email", "warehouse", "Loaded."),
            ("age", "model", "Years."),
        ]
        + [("note", "missing", None)],
    ),
    "documentation_run": (
        "item_id origin",
        [(203, "edit"), *((item_id, "model") for item_id in (110, 130, 202))]
        + [(item_id, "catalog") for item_id in (102, 111, 201, 211, 212, 213)]
        + [(item_id, "missing") for item_id in (101, 104, 112, 113, 131, 204, 220)],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_output_matches_hand_computed_rows(spark, worked_dir, name):
    columns, expected = EXPECTED[name]
    assert Counter(
        collect_sorted_tuples(
            discover_commands()[name](spark, worked_dir), *columns.split()
        )
    ) == Counter(expected)
