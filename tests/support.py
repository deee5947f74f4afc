"""Helpers for building small test datasets and for comparing Spark's results with DuckDB's."""

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stewardry import sql_definitions
from stewardry.sources.schemas import SCHEMAS

SOURCE = "postgres-main"
WAREHOUSE = "snowflake-main"

statements = cache(sql_definitions.statements)


def get_shared_tables_dir(scale_factor: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    if not os.getenv("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run_sql(statement: str, data_dir: str) -> list[dict]:
    """Run a SQL statement in DuckDB against the Parquet tables in a directory and return the rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table().to_pylist()


def run_sql_definition(name: str, data_dir: str) -> list[dict]:
    """Run one of the library's SQL definitions in DuckDB and return the rows."""
    return run_sql(statements()[name], data_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or ["*"]))),
        key=repr,
    )


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that both inputs have the same rows and column order, ignoring row order."""
    actual_counts, expected_counts = (
        Counter(map(_normalise_value, rows)) for rows in (actual, expected)
    )
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"


def _normalise_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple((name, _normalise_value(item)) for name, item in value.items())
    if isinstance(value, list):
        return tuple(map(_normalise_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    # Round to float32 to ignore floating-point differences caused by summation order.
    return pa.scalar(value, pa.float32()).as_py() if isinstance(value, float) else value


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with each stage's total of shuffle write and output records."""
    sc = spark.sparkContext
    tag = uuid4().hex
    record_counts = []
    sc.addJobTag(tag)
    try:
        yield record_counts
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag):
        tracked_stage_ids = filter(
            tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds
        )
        stages = map(jvm_sc.statusStore().lastStageAttempt, tracked_stage_ids)
        record_counts += [
            stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages
        ]


@contextmanager
def _track_spark_jobs(spark: SparkSession) -> Iterator[list[int]]:
    sc = spark.sparkContext
    tag = uuid4().hex
    job_ids = []
    sc.addJobTag(tag)
    try:
        yield job_ids
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc._jsc.sc().statusTracker().getJobIdsForTag(tag)


@contextmanager
def broadcasts_made(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the IDs of the block's broadcast exchange jobs."""
    store = spark.sparkContext._jsc.sc().statusStore()
    broadcast_job_ids = []
    with _track_spark_jobs(spark) as job_ids:
        yield broadcast_job_ids
    broadcast_job_ids += [
        job_id
        for job_id in job_ids
        if "broadcast exchange" in store.job(job_id).jobTags().mkString()
    ]


@contextmanager
def rows_received(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with each task's shuffle read record count."""
    store = spark.sparkContext._jsc.sc().statusStore()
    tracker = spark.sparkContext.statusTracker()
    record_counts = []
    with _track_spark_jobs(spark) as job_ids:
        yield record_counts
    for job_id in job_ids:
        for stage in filter(
            None, map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        ):
            tasks = store.taskList(
                stage.stageId, stage.currentAttemptId, max(stage.numTasks, 1)
            )
            task_metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
            record_counts += [
                metrics.get().shuffleReadMetrics().recordsRead()
                for metrics in task_metrics
                if metrics.isDefined()
            ]


def read_json_lines(directory: Path) -> list[dict]:
    """Read all records from a directory of JSON Lines part files written by Spark."""
    return [
        json.loads(line)
        for part_file in directory.glob("*.json")
        for line in part_file.read_bytes().splitlines()
    ]


def timestamp_at_day(day_offset: float) -> datetime:
    """Return the UTC timestamp the given number of days after 2025-01-01."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)


def path_of(key: str, bucket: str = "lake") -> str:
    """Return the qualified name of an S3 object."""
    return f"default/s3/s3-main/{bucket}/{key}"


class EstateBuilder:
    """Builds Parquet input tables from synthetic rows, filling in IDs and other required values."""

    def __init__(self, data_dir: Path) -> None:
        self._folder = data_dir
        self._rows: dict[str, list[dict]] = {table: [] for table in SCHEMAS}
        self._last_id = 0

    def add(self, table: str, **values: object) -> dict:
        """Add and return a row. A leading ID column is auto-incremented unless a value is provided."""
        self._last_id += 1
        first_column = SCHEMAS[table].split()[0]
        row = (
            {first_column: self._last_id} if first_column.endswith("_id") else {}
        ) | values
        self._rows[table].append(row)
        return row

    def listing(self, key: str, bucket: str = "lake", **values: object) -> dict:
        defaults = {
            "listed_at": timestamp_at_day(1),
            "size_bytes": 1,
            "last_modified": timestamp_at_day(0),
            "etag": '"e"',
        }
        return self.add(
            "object_listings", bucket_name=bucket, object_key=key, **defaults | values
        )

    def file(
        self, key: str, *lines: str | None, bucket: str = "lake", first_line: int = 1
    ) -> None:
        """Add an object listing and the lines of its file."""
        self.listing(key, bucket)
        for line_no, text in enumerate(lines, first_line):
            self.add(
                "file_lines",
                bucket_name=bucket,
                object_key=key,
                line_no=line_no,
                line_text=text,
            )

    def asset(self, name: str, type_name: str = "Table", **values: object) -> dict:
        defaults = {"qualified_name": name, "status": "ACTIVE"}
        return self.add(
            "catalog_assets", asset_name=name, type_name=type_name, **defaults | values
        )

    def object_asset(
        self, key: str, bucket: str | None = "lake", **values: object
    ) -> dict:
        return self.asset(
            key,
            "S3Object",
            bucket_name=bucket,
            **{"qualified_name": path_of(key, bucket)} | values,
        )

    def table(self, name: str, connection: str, *columns: str, **values: object) -> str:
        """Add a table and its columns, and return its qualified name."""
        values = {"qualified_name": f"{connection}/{name}"} | values
        self.asset(name, connection_name=connection, **values)
        for ordinal, column in enumerate(columns, 1):
            self.column(values["qualified_name"], column, ordinal=ordinal)
        return values["qualified_name"]

    def column(self, table_qn: str, name: str, **values: object) -> dict:
        return self.add(
            "catalog_columns",
            table_qn=table_qn,
            column_name=name,
            **{"status": "ACTIVE"} | values,
        )

    def process(
        self, inputs: list | None, outputs: list | None, **values: object
    ) -> dict:
        defaults = {
            "type_name": "Process",
            "process_name": "copy",
            "connection_qn": "other",
            "status": "ACTIVE",
        }
        return self.add(
            "lineage_processes",
            input_qns=inputs,
            output_qns=outputs,
            **defaults | values,
        )

    def response(
        self, task: str, subject: str, text: str | None, **values: object
    ) -> dict:
        values = {"responded_at": timestamp_at_day(1)} | values
        return self.add(
            "model_responses",
            task_name=task,
            subject_qn=subject,
            response_text=text,
            **values,
        )

    def edit(
        self,
        asset_qn: str | None,
        column: str | None,
        text: str | None,
        **values: object,
    ) -> dict:
        values = {
            "edited_at": timestamp_at_day(1),
            "edit_kind": "column_description",
            "has_changes": True,
        } | values
        return self.add(
            "description_edits",
            asset_qn=asset_qn,
            column_name=column,
            new_text=text,
            **values,
        )

    def metric(
        self,
        operation: str,
        start_time: datetime,
        duration_s: float,
        succeeded: bool = True,
    ) -> dict:
        timing = {
            "start_time": start_time,
            "end_time": start_time + timedelta(seconds=duration_s),
            "duration_s": duration_s,
        }
        return self.add(
            "run_metrics",
            run_id=1,
            bucket_name="lake",
            operation_name=operation,
            succeeded=succeeded,
            **timing,
        )

    def write(self) -> str:
        """Append each table's buffered rows as a new Parquet file and return the data directory."""
        for table, rows in self._rows.items():
            table_dir = self._folder / f"{table}.parquet"
            if rows or not table_dir.exists():
                table_dir.mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    pa.Table.from_pylist(rows, _get_arrow_schema(table)),
                    table_dir / f"{uuid4().hex}.parquet",
                )
                rows.clear()
        return str(self._folder)


@cache
def _get_arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
