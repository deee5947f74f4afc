"""Tests for settings, input validation, stored tables and bucket folders."""

import mmap
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stewardry import Estate, Settings
from stewardry.plans.cataloging import (
    catalog_sync,
    ingest_bucket_folders,
    ingest_listed_files,
    report_unreadable_files,
    scan_bucket_folders,
    scan_listed_files,
)
from stewardry.settings import NOW_ENV_VAR, SettingsError
from stewardry.sources import bucket_folders
from stewardry.sources.folder import Folder
from stewardry.sources.schemas import SchemaError
from stewardry.sources.scratch import (
    materialize,
    scratch_folder,
    shared_folder,
    workspace,
)
from stewardry.sources.stored import TableOverlay, KeyedTable, StoredTable
from stewardry.streaming.objects import stream_object_discovery
from stewardry.streaming.personal_data import stream_value_scan
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize(
    "values",
    [
        {"source_connection": ""},
        {"source_path": None},
        {"fallback_tags": "none"},
        {"lineage_depth": 0},
        {"now": datetime(2025, 1, 1)},
        {"model_url": "https://model.invalid"},
    ],
)
def test_rejects_invalid_settings(values):
    with pytest.raises(SettingsError):
        Settings(**values)


def test_lineage_connection_is_derived_from_source_path():
    assert (
        Settings(source_path="default/postgres/7/SHOP/SALES").lineage_connection
        == "default/postgres/7"
    )


def test_schema_validation_reports_all_mismatches(spark, tmp_path):
    spark.range(1).select(F.lit(1).alias("bucket_name")).write.parquet(
        f"{tmp_path}/scan_state.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="bucket_name should be string but is int; last_run .* missing",
    ):
        Estate(spark, str(tmp_path)).check("scan_state")


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_folder(spark).path.removeprefix("file:") in path for path in files
    )


def test_rejects_cluster_without_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(Folder(spark, str(tmp_path)))
    assert table.read() is None
    table.replace(spark.range(2), "first")
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(4).filter(F.assert_true(F.col("id") < 3).isNull()), "second"
        )
    assert table.read().count() == 2
    table.replace(table.read().union(spark.range(3)), "second")
    assert table.read().count() == 5


def test_writes_are_idempotent_per_label(spark, tmp_path):
    table = StoredTable(Folder(spark, str(tmp_path)))
    table.replace(spark.range(2), "first")
    table.replace(spark.range(3), "second")
    assert table.replace(spark.range(9), "first").count() == 2
    assert table.read().count() == 3


def test_upserts_keep_latest_row_per_key_across_compaction(spark, tmp_path):
    schema = "key string, version int"
    table = KeyedTable(
        Folder(spark, str(tmp_path)), schema, ["key"], ["version"], compact_every=2
    )
    assert table.read().count() == 0
    for batch_id, rows in enumerate(
        [[("a", 2), ("b", 1)], [("a", 1), ("b", 3)], [("b", 2), ("c", 1)]]
    ):
        table.upsert(spark.createDataFrame(rows, schema), f"batch{batch_id}")
    assert collect_sorted_tuples(table.read()) == [("a", 2), ("b", 3), ("c", 1)]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


@pytest.fixture
def buckets(tmp_path):
    # Synthetic files, some with deliberately undecodable bytes.
    contents = {
        "one/plain.csv": b"id,name\n1,a\n2,b",
        "one/a/b/c/d/deep file.csv": b"\xef\xbb\xbfn\r\n1\r\n",
        "one/_hidden.csv": b"n\n" + b"1,2\n\xff\n" * 5000 + b"1.5\n",
        "one/empty.csv": b"",
        "two/binary.csv": b"\xff\xfe\n1\n",
        "two/other.CSV": b"n\n",
        "loose.csv": b"n\n",
    }
    for name, content in contents.items():
        path = tmp_path / "buckets" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(tmp_path / "buckets")


def test_bucket_scan_lists_files_and_infers_schemas(spark, buckets):
    assert collect_sorted_tuples(scan_bucket_folders(spark, buckets)) == [
        ("one", "_hidden.csv", 30006, True, 1, "n (float64)"),
        ("one", "a/b/c/d/deep file.csv", 9, True, 1, "n (int64)"),
        ("one", "empty.csv", 0, False, 0, ""),
        ("one", "plain.csv", 15, True, 2, "id (int64); name (object)"),
        ("two", "binary.csv", 5, False, 0, ""),
    ]


@pytest.mark.parametrize("job", [scan_listed_files, ingest_listed_files])
def test_unreadable_files_are_reported_without_failing_job(
    spark, buckets, settings, job
):
    path_with_missing_file = F.replace("path", F.lit("plain.csv"), F.lit("gone"))
    estate = Estate(spark, buckets, settings)
    result_df = job(
        estate,
        bucket_folders.list_files(spark, buckets).withColumn(
            "path", path_with_missing_file
        ),
    )
    has_content = dict(
        collect_sorted_tuples(result_df, "object_key", result_df.columns[3])
    )
    assert has_content["_hidden.csv"] and not has_content["plain.csv"]
    failures_df = estate.stored("unreadable_files")
    assert collect_sorted_tuples(failures_df, "object_key", "reason", "size_bytes") == [
        ("binary.csv", "undecodable_header", 5),
        ("empty.csv", "empty_header", 0),
        ("plain.csv", "not_opened", None),
    ]
    assert (
        "FileNotFoundError"
        in dict(collect_sorted_tuples(failures_df, "reason", "error_message"))[
            "not_opened"
        ]
    )


def test_object_reads_reject_path_traversal_outside_bucket(spark, small, buckets):
    Path(buckets, "one", "broken.csv").write_bytes(b'"a,b\r\n')
    for key in ("plain.csv", "broken.csv", "broken.csv", "../loose.csv", "absent.txt"):
        small.listing(key, "one")
    report_df = report_unreadable_files(spark, small.write(), root=buckets)
    expected = [("../loose.csv", "not_opened"), ("broken.csv", "broken_header")]
    assert collect_sorted_tuples(report_df, "object_key", "reason") == expected


@pytest.mark.parametrize("split_bytes", [1, 4, 1000])
def test_lines_are_numbered_across_splits(spark, tmp_path, split_bytes):
    (tmp_path / "bucket").mkdir()
    (tmp_path / "bucket" / "t.csv").write_bytes(
        b"a,b\n\n\xff\r\na rather long line\n\xc3\xa9\r\nend"
    )
    listing_df = bucket_folders.list_files(spark, str(tmp_path))
    lines_df = bucket_folders.read_all_lines(listing_df, str(tmp_path), split_bytes)
    expected = ["a,b", "", None, "a rather long line", "é", "end"]
    assert collect_sorted_tuples(lines_df, "line_no", "line_text") == list(
        enumerate(expected, 1)
    )


def test_ingested_folders_can_be_cataloged(spark, buckets, empty_dir, settings):
    for _ in range(2):
        counts = dict(
            collect_sorted_tuples(
                ingest_bucket_folders(spark, buckets, settings),
                "object_key",
                "line_count",
            )
        )
    assert (counts["_hidden.csv"], counts["empty.csv"]) == (10_002, 0)
    assert (
        Estate(spark, empty_dir, settings)
        .listings.select("listing_id")
        .distinct()
        .count()
        == 12
    )
    descriptions = dict(
        collect_sorted_tuples(
            catalog_sync(spark, empty_dir, settings), "object_key", "description"
        )
    )
    assert descriptions.keys() == counts.keys()
    assert (
        descriptions["_hidden.csv"]
        == "Data for table _HIDDEN\n\nSchema: 1 columns - n (float64) [e.g., 1.5]"
    )


def test_streams_read_ingested_files_without_double_counting_lines(
    spark, buckets, settings
):
    for appended_bytes in (b"", b"\n3,c\n"):
        with Path(buckets, "one", "plain.csv").open("ab") as file:
            file.write(appended_bytes)
        ingest_bucket_folders(spark, buckets, settings)
        counts = dict(
            collect_sorted_tuples(
                stream_value_scan(spark, buckets, settings), "object_key", "line_count"
            )
        )
    assert (counts["plain.csv"], counts["_hidden.csv"]) == (3, 5001)
    assert stream_object_discovery(spark, buckets, settings).count() == 10


def test_run_timestamp_uses_current_time_unless_overridden(monkeypatch):
    assert Settings().started().now == datetime(2025, 7, 1, tzinfo=UTC)
    monkeypatch.delenv(NOW_ENV_VAR)
    assert datetime.now(UTC) <= Settings().started().now <= datetime.now(UTC)


def test_small_upserts_avoid_history_listing_and_full_table_rewrite(
    spark, tmp_path, monkeypatch
):
    def make_versioned_df(row_count, version):
        return spark.range(row_count, numPartitions=1).withColumn(
            "version", F.lit(version)
        )

    monkeypatch.delattr(Folder, "names")
    table = KeyedTable(
        Folder(spark, str(tmp_path)),
        "id bigint, version int",
        ["id"],
        ["version"],
        compact_every=4,
    )
    table.initialize(make_versioned_df(50_000, 0))
    for batch_id in range(1, 10):
        table.upsert(make_versioned_df(batch_id, batch_id), f"batch{batch_id}")
    assert collect_sorted_tuples(table.read().groupBy("version").count()) == [
        (0, 49_991),
        (9, 9),
    ]
    files = table.read().inputFiles()
    assert len(files) <= 4 and any("initial" in path for path in files)


@pytest.mark.parametrize("max_layers", [2, 8])
def test_overlay_applies_latest_update_with_or_without_compaction(
    spark, tmp_path, max_layers
):
    schema = "id bigint, text string"
    overlay = TableOverlay(Folder(spark, str(tmp_path)), schema, "id", max_layers)
    overlay.write(
        spark.createDataFrame([(8, "added"), (9, "added")], schema),
        "first",
        are_new=True,
    )
    updates = {
        "second": [(1, "old"), (2, None)],
        "third": [(1, "new"), (9, "changed")],
        "fourth": [],
    }
    for label, rows in [*updates.items(), ("second", [(1, "replayed")])]:
        overlay.write(spark.createDataFrame(rows, schema), label)
    (tmp_path / "0000000009-snapshot-unfinished").mkdir()
    current_df = overlay.over(
        spark.createDataFrame([(1, "given"), (2, "given"), (3, "given")], schema)
    )
    assert collect_sorted_tuples(current_df) == [
        (1, "new"),
        (2, None),
        (3, "given"),
        (8, "added"),
        (9, "changed"),
    ]


def test_workspace_cleans_up_only_its_own_tables_on_error(spark):
    folder = scratch_folder(spark)
    earlier_df = materialize(spark.range(1))
    names_before = set(folder.names())
    with pytest.raises(ZeroDivisionError), workspace(spark) as retain_outer:
        with workspace(spark) as retain_inner:
            inner_df = retain_inner(materialize(spark.range(3)))
        retained_df = retain_outer(inner_df)
        raise ZeroDivisionError
    later_df = materialize(spark.range(2))
    assert len(set(folder.names()) - names_before) == 2
    assert [df.count() for df in (earlier_df, later_df, retained_df)] == [1, 2, 3]


def test_workspace_unions_retained_dataframes_into_one_table(spark):
    with workspace(spark) as retain:
        retained_df = retain(*(spark.range(start, start + 2) for start in (0, 1, 5)))
    assert sorted(row.id for row in retained_df.collect()) == [0, 1, 1, 2, 5, 6]
    assert len({path.rpartition("/")[0] for path in retained_df.inputFiles()}) == 1


def test_workspace_releases_heap_memory_on_exit(spark):
    runtime = spark.sparkContext._jvm.Runtime.getRuntime()
    df = spark.range(4000)
    with workspace(spark):
        pass
    baseline_heap_bytes = runtime.totalMemory() - runtime.freeMemory()
    for _ in range(3):
        with workspace(spark) as retain:
            retain(
                df.select(
                    F.crc32(
                        F.repeat(F.col("id").cast("string"), 15_000).cast("binary")
                    ).alias("crc")
                )
            )
        assert (
            runtime.totalMemory() - runtime.freeMemory()
            < baseline_heap_bytes + 150_000_000
        )


def test_workspace_returns_freed_off_heap_memory_to_os(spark):
    jvm, block_size = spark.sparkContext._jvm, 100_000
    platform = jvm.org.apache.spark.unsafe.Platform
    statm_path = Path(f"/proc/{jvm.ProcessHandle.current().pid()}/statm")

    def get_rss_bytes():
        return int(statm_path.read_text().split()[1]) * mmap.PAGESIZE

    with workspace(spark):
        blocks = sorted(map(platform.allocateMemory, [block_size] * 2000))
        for block in blocks:
            platform.setMemory(block, 1, block_size)
    rss_before = get_rss_bytes()
    retained_blocks = blocks[49::50]
    with workspace(spark):
        for block in set(blocks) - set(retained_blocks):
            platform.freeMemory(block)
    released_bytes = rss_before - get_rss_bytes()
    for block in retained_blocks:
        platform.freeMemory(block)
    assert released_bytes > block_size * len(blocks) / 2
