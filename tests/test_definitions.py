"""Tests that each entry point matches its SQL definition on typical, edge-case and empty tables."""

import json

import pytest

from stewardry.cli import discover_commands
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_dicts,
    get_shared_tables_dir,
    statements,
)

COMMANDS = discover_commands()
SQL_DEFINED_COMMANDS = [name for name in COMMANDS if name in statements()]

# Maps entry points with free-text or implementation-defined columns to the SQL definition of their other columns.
PARTIAL_SQL_DEFINITIONS = {
    "file_description_prompts": "file_prompt_details",
    "pii_request_payloads": "table_definitions",
    "column_description_prompts": "undescribed_column_lists",
    "glossary_readme_prompts": "readme_prompt_contexts",
    "stream_first_seen_objects": "uncataloged_objects",
    "run_phase_metrics": "run_phase_totals",
}


@pytest.fixture(params=["shared", "odd_dir", "empty_dir"])
def data_dir(request):
    return (
        get_shared_tables_dir("sf0.01")
        if request.param == "shared"
        else request.getfixturevalue(request.param)
    )


@pytest.mark.parametrize("name", SQL_DEFINED_COMMANDS)
def test_result_matches_sql_definition(spark, data_dir, name):
    assert_same_rows(
        collect_dicts(COMMANDS[name](spark, data_dir)),
        run_sql_definition(name, data_dir),
    )


@pytest.mark.parametrize("name", PARTIAL_SQL_DEFINITIONS)
def test_specified_columns_match_partial_sql_definition(spark, data_dir, name):
    def parse_payloads(rows):
        return [
            row | {"payload": json.loads(row["payload"])} if "payload" in row else row
            for row in rows
        ]

    actual = collect_dicts(
        COMMANDS[name](spark, data_dir).drop(
            "prompt", "listing_id", "listed_at", "duration_s"
        )
    )
    assert_same_rows(
        parse_payloads(actual),
        parse_payloads(run_sql_definition(PARTIAL_SQL_DEFINITIONS[name], data_dir)),
    )


@pytest.mark.parametrize(
    "name", sorted(COMMANDS.keys() - {*SQL_DEFINED_COMMANDS, *PARTIAL_SQL_DEFINITIONS})
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert collect_dicts(COMMANDS[name](spark, empty_dir)) == []


def test_edge_case_tables_exercise_every_sql_definition(odd_dir):
    assert [
        name for name in SQL_DEFINED_COMMANDS if not run_sql_definition(name, odd_dir)
    ] == []
