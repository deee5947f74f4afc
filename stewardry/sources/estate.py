"""Read and write access to the tables of a data estate for a single run."""

import re
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stewardry.settings import DEFAULTS, Settings, SettingsError
from stewardry.sources.folder import Folder
from stewardry.sources.schemas import (
    APPEND_ONLY_TABLES,
    OBJECT_KEY,
    SCHEMAS,
    validate_schema,
    stored_schema,
)
from stewardry.sources.scratch import shared_folder
from stewardry.sources.stored import TableOverlay, StoredTable

# Primary key of each table that supports row-level upserts.
_OVERLAY_KEYS = {"catalog_assets": "asset_id", "catalog_columns": "column_id"}


class Estate:
    """Reads input tables from ``{data_dir}/{table}.parquet`` and stores job outputs.

    Inputs are never modified. Inserts and updates to the catalog, logs and file content are written to
    the output folder and merged with the input on read. Any other table is written as a new snapshot,
    which replaces the input in subsequent reads.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        if not data_dir:
            raise SettingsError("missing required settings: data_dir")
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.settings = settings.started()
        self.run_id = uuid4().hex[:12]
        self._output_dir = settings.output_dir

    @cached_property
    def output(self) -> Folder:
        """The root folder for this run's persistent output."""
        if not self._output_dir:
            self._output_dir = (
                f"{shared_folder(self.spark).path}/stewardry-output-{uuid4().hex}"
            )
        return Folder(self.spark, str(self._output_dir))

    def read(self, table: str) -> DataFrame:
        """Read an input table with all stored changes applied."""
        reader = self.spark.read.schema(stored_schema(table))
        if table in _OVERLAY_KEYS and self._output_dir:
            return self._amendments(table).over(reader.parquet(self._input_path(table)))
        input_paths = [self._input_path(table)] if self._is_given(table) else []
        if self._has_appended(table):
            return reader.parquet(*input_paths, f"{self._appended(table).path}/run-*")
        stored_df = self.stored(table)
        if stored_df is None:
            return reader.parquet(self._input_path(table))
        if table == "file_lines" and input_paths:
            ingested_keys = stored_df.filter("line_no = 1").select(*OBJECT_KEY)
            return stored_df.unionByName(
                reader.parquet(*input_paths).join(
                    ingested_keys, OBJECT_KEY, "left_anti"
                )
            )
        return stored_df

    def log(self, table: str) -> DataFrame:
        """Read a log table, returning an empty DataFrame if it does not exist yet."""
        if self._is_given(table) or self._has_appended(table):
            return self.read(table)
        return self.spark.createDataFrame([], stored_schema(table)).limit(0)

    def append(self, table: str, df: DataFrame) -> None:
        """Atomically append rows to a log table."""
        with self._appended(table).publishing(
            f"run-{self.run_id}-{uuid4().hex[:8]}"
        ) as staging_path:
            df.write.parquet(staging_path)

    def amend(
        self, table: str, df: DataFrame, step: str = "result", *, are_new: bool = False
    ) -> None:
        """Upsert rows into a catalog table. The write is skipped if this run has already committed the step."""
        self._amendments(table).write(df, f"{self.run_id}-{step}", are_new)

    def stored(self, table: str) -> DataFrame | None:
        """Return the current state of a stored table, or None if no job has written to it."""
        if not self._output_dir:
            return None
        if table in _OVERLAY_KEYS:
            return self.read(table) if self.table_folder(table).names() else None
        schema = stored_schema(table) if table in SCHEMAS else None
        return StoredTable(self.table_folder(table), schema).read()

    def store(self, table: str, df: DataFrame, step: str = "result") -> DataFrame:
        """Replace a stored table and return it. The write is skipped if this run has already committed the step."""
        return StoredTable(self.table_folder(table), df.schema).replace(
            df, f"{self.run_id}-{step}"
        )

    def stream(self, table: str) -> DataFrame:
        """Read an input table as a file stream, including the rows that jobs add to it."""

        def read_parquet_stream(path: str, schema: str = SCHEMAS[table]) -> DataFrame:
            reader = self.spark.readStream.schema(schema).option(
                "maxFilesPerTrigger", self.settings.files_per_batch
            )
            return reader.parquet(path)

        # A plain path must be a directory, so use a glob to also support single-file tables.
        input_stream = read_parquet_stream(
            re.sub(r"[^/]+$", r"{\g<0>}", self._input_path(table))
        )
        if table == "file_lines":
            ingested_stream = read_parquet_stream(
                f"{self.table_folder(table).path}/*",
                f"{SCHEMAS[table]}, is_new boolean",
            )
            return input_stream.union(ingested_stream.filter("is_new").drop("is_new"))
        return (
            input_stream.union(
                read_parquet_stream(f"{self._appended(table).path}/run-*")
            )
            if table in APPEND_ONLY_TABLES
            else input_stream
        )

    def check(self, *tables: str) -> None:
        """Raise ``SchemaError`` if any of these inputs is in use and does not match its declared schema."""
        for table in tables:
            if self._is_given(table) or not (
                self._has_appended(table) or self.stored(table) is not None
            ):
                validate_schema(
                    table, self.spark.read.parquet(self._input_path(table)).schema
                )

    def table_folder(self, table: str) -> Folder:
        """Return the output folder of a stored table."""
        return self.output / f"tables/{table}"

    def stamped_folder(self, parent: str, name: str) -> Folder:
        """Return an unused folder for a report or model, suffixed with the run timestamp."""
        folder = self.output / parent
        return folder / folder.unused(f"{name}_{self.settings.now:%Y%m%d_%H%M%S}")

    def _input_path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def _is_given(self, table: str) -> bool:
        return Folder(self.spark, self.data_dir).has(f"{table}.parquet")

    def _amendments(self, table: str) -> TableOverlay:
        return TableOverlay(
            self.table_folder(table), stored_schema(table), _OVERLAY_KEYS[table]
        )

    def _appended(self, table: str) -> Folder:
        return self.output / f"logs/{table}"

    def _has_appended(self, table: str) -> bool:
        if table not in APPEND_ONLY_TABLES or not self._output_dir:
            return False
        return any(name.startswith("run-") for name in self._appended(table).names())

    @property
    def listings(self) -> DataFrame:
        """The object listings recorded by bucket scans."""
        return self.read("object_listings")

    @property
    def lines(self) -> DataFrame:
        """The content of the objects, one row per line."""
        return self.read("file_lines")

    @property
    def assets(self) -> DataFrame:
        """The catalog's tables, objects, dashboards and glossary items."""
        return self.read("catalog_assets")

    @property
    def columns(self) -> DataFrame:
        """The columns of the catalog's tables and views."""
        return self.read("catalog_columns")

    @property
    def processes(self) -> DataFrame:
        """The stored lineage processes."""
        return self.read("lineage_processes")

    @property
    def responses(self) -> DataFrame:
        """The raw LLM responses."""
        return self.read("model_responses")
