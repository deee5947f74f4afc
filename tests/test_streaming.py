"""Tests that streaming results are independent of input order, batching, duplicate delivery and restarts."""

import random
from dataclasses import replace
from functools import partialmethod
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stewardry import Estate
from stewardry.cli import discover_commands
from stewardry.sources.stored import KeyedTable
from stewardry.streaming.documentation import rejected_edits, stream_description_edits
from stewardry.streaming.objects import stream_first_seen_objects
from tests.support import (
    assert_same_rows,
    timestamp_at_day,
    run_sql_definition,
    collect_dicts,
    get_shared_tables_dir,
    collect_sorted_tuples,
)

STREAMED_TABLES = {
    "stream_object_discovery": "object_listings",
    "stream_catalog_upsert": "object_listings",
    "stream_run_metric_windows": "run_metrics",
    "stream_description_edits": "description_edits",
    "stream_model_classification": "model_responses",
    "stream_value_scan": "file_lines",
}


def simulate_micro_batches(table_name, input_dir):
    """Write the shuffled table in three batches, yielding the input directory after each one.

    The other tables are symlinked into the directory. For log tables, later batches also include
    duplicates of previously delivered rows.
    """
    source_dir = Path(get_shared_tables_dir("sf0.001"))
    (input_dir / f"{table_name}.parquet").mkdir(parents=True)
    for path in source_dir.glob("*.parquet"):
        if path.stem != table_name:
            (input_dir / path.name).symlink_to(path)
    source_table = pq.read_table(source_dir / f"{table_name}.parquet")
    rows = source_table.to_pylist()
    random.Random(4).shuffle(rows)
    for batch_id in range(3):
        duplicates = rows[:30:3] if batch_id and table_name != "file_lines" else []
        batch = pa.Table.from_pylist(
            rows[batch_id::3] + duplicates, source_table.schema
        )
        pq.write_table(
            batch, input_dir / f"{table_name}.parquet" / f"{batch_id}.parquet"
        )
        yield str(input_dir)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_restarts_on_shuffled_input_match_batch_result(spark, tmp_path, settings, name):
    for data_dir in simulate_micro_batches(STREAMED_TABLES[name], tmp_path / "input"):
        result_df = discover_commands()[name](spark, data_dir, settings)
    assert_same_rows(
        collect_dicts(result_df),
        run_sql_definition(name, get_shared_tables_dir("sf0.001")),
    )

    output_files = sorted(Path(settings.output_dir, "tables").rglob("*.parquet"))
    discover_commands()[name](spark, data_dir, settings)
    assert (
        sorted(Path(settings.output_dir, "tables").rglob("*.parquet")) == output_files
    )


@pytest.mark.parametrize(
    "name", [name for name in STREAMED_TABLES if name != "stream_object_discovery"]
)
def test_batch_replay_after_failure_is_idempotent(
    spark, tmp_path, settings, monkeypatch, name
):
    *_, data_dir = simulate_micro_batches(STREAMED_TABLES[name], tmp_path / "input")
    settings = replace(settings, files_per_batch=1)
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, rows, label):
        original_upsert(table, rows, label)
        if "batch1" in label and "rejected" not in table.folder.path:
            raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(KeyedTable, "upsert", upsert_then_fail)
        discover_commands()[name](spark, data_dir, settings)
    assert_same_rows(
        collect_dicts(discover_commands()[name](spark, data_dir, settings)),
        run_sql_definition(name, get_shared_tables_dir("sf0.001")),
    )


@pytest.mark.parametrize(
    "name", ["stream_catalog_upsert", "stream_description_edits", "stream_value_scan"]
)
def test_compaction_between_batches_preserves_results(
    spark, tmp_path, settings, monkeypatch, name
):
    *_, data_dir = simulate_micro_batches(STREAMED_TABLES[name], tmp_path / "input")
    monkeypatch.setattr(
        KeyedTable, "__init__", partialmethod(KeyedTable.__init__, compact_every=2)
    )
    result_df = discover_commands()[name](
        spark, data_dir, replace(settings, files_per_batch=1)
    )
    assert list(Path(settings.output_dir).glob("tables/*/*snapshot*batch1*"))
    assert_same_rows(
        collect_dicts(result_df),
        run_sql_definition(name, get_shared_tables_dir("sf0.001")),
    )


def test_first_seen_objects_are_emitted_once_regardless_of_event_time(
    spark, small, settings
):
    small.object_asset("known.csv", status="DELETED")
    small.listing("known.csv")
    first_listing = small.listing("new.csv", listed_at=timestamp_at_day(100))
    stream_first_seen_objects(spark, small.write(), settings)

    small.listing("new.csv", listed_at=timestamp_at_day(1))
    small.listing("new.csv", listed_at=timestamp_at_day(5000))
    late_listing = small.listing("late.csv", listed_at=timestamp_at_day(0))
    first_seen_df = stream_first_seen_objects(spark, small.write(), settings)
    expected = [
        ("late.csv", late_listing["listing_id"]),
        ("new.csv", first_listing["listing_id"]),
    ]
    assert collect_sorted_tuples(first_seen_df, "object_key", "listing_id") == expected


def test_rejected_edits_are_quarantined_with_reason(spark, odd_dir, settings):
    stream_description_edits(spark, odd_dir, settings)
    assert dict(
        collect_sorted_tuples(
            rejected_edits(Estate(spark, odd_dir, settings)).read(),
            "new_text",
            "reason",
        )
    ) == {
        " \n": "blank_text",
        "unchanged": "unchanged",
        "miscased": "unknown_column",
        "aimless": "unknown_column",
    }
