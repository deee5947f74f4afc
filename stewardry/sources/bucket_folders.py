"""List and read raw CSV files at ``{root}/{bucket_name}/{object_key}`` on the executors.

Spark's built-in file sources are unsuitable here: they collect the full listing on the driver, skip empty
and hidden files, cannot stop early and do not provide line numbers. ``root`` is a local path or any URI
supported by ``pyarrow.fs``.
"""

import io
import os
import re
import sys
import time
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, islice
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stewardry.functions.csv_text import (
    BYTE_ORDER_MARK,
    FIELD_WITH_COMMA,
    WELL_FORMED_WITH_COMMA,
)
from stewardry.sources.schemas import OBJECT_KEY, SCHEMAS
from stewardry.sources.scratch import materialize

# Serialize this module's code with task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 128 << 20

# Reason codes for files whose schema cannot be inferred.
NOT_OPENED = "not_opened"
UNDECODABLE = "undecodable_header"
EMPTY = "empty_header"
BROKEN = "broken_header"

_HEADER_ERRORS = {
    UNDECODABLE: "the header is not valid UTF-8",
    EMPTY: "the header is empty",
    BROKEN: "a quoted field of the header is not closed, or is followed by more than a comma",
}

_HEAD_SCHEMA = (
    f"{SCHEMAS['file_lines']}, reason string, size_bytes bigint, error_message string"
)
_BLOCK_SCHEMA = "bucket_name string, object_key string, known_lines bigint, lines_before bigint, lines array<binary>"
_ENTRY_SCHEMA = (
    "path string, is_folder boolean, size_bytes bigint, last_modified timestamp"
)

# At this directory depth, each remaining subtree is listed recursively by a single task.
_PARALLEL_LISTING_DEPTH = 3
_BATCH_ROWS = 4096
_BLOCK_BYTES = 1 << 20
_BATCH_BLOCKS = 16
_RETRY_DELAYS_S = (0.2, 1, 5)
_NON_RETRYABLE_ERRORS = (
    FileNotFoundError,
    PermissionError,
    IsADirectoryError,
    NotADirectoryError,
)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per file in the buckets, with its ``path``, ``size_bytes`` and ``last_modified``."""
    base = _base_path(root)
    root_entry = spark.range(1, numPartitions=1).select(
        F.lit(base).alias("path"), F.lit(True).alias("is_folder")
    )
    entries = _flat_map(
        root_entry, root, partial(_list_entries, recursive=False), _ENTRY_SCHEMA
    )
    for level in range(2, _PARALLEL_LISTING_DEPTH + 1):
        entries = _flat_map(
            _repartition_entries(entries),
            root,
            partial(_list_entries, recursive=level == _PARALLEL_LISTING_DEPTH),
            _ENTRY_SCHEMA,
        )
    parts = F.split(F.substr("path", F.lit(len(base) + 2)), "/", 2)
    return entries.where(~F.col("is_folder") & (F.size(parts) == 2)).select(
        parts[0].alias("bucket_name"),
        F.get(parts, 1).alias("object_key"),
        "path",
        "size_bytes",
        "last_modified",
    )


def with_file_paths(objects: DataFrame, root: str) -> DataFrame:
    """Add a ``path`` column with each object's expected file location."""
    return objects.withColumn(
        "path", F.concat_ws("/", F.lit(_base_path(root)), *OBJECT_KEY)
    )


def read_heads(
    listing: DataFrame, root: str, row_count: int
) -> tuple[DataFrame, DataFrame]:
    """Read each file's header and first ``row_count`` data rows, returning ``file_lines`` and the failed files.

    Reading stops as soon as enough rows are found. I/O errors are retried unless the file is missing or access
    is denied. Each failure has a ``reason``, an ``error_message`` and, if the file was opened, its ``size_bytes``.
    """

    def try_read_head(
        files: fs.FileSystem, bucket: str, key: str, path: str
    ) -> list[tuple]:
        try:
            return [
                (bucket, key, *row)
                for row in _read_with_retries(
                    partial(_read_head, files, path, row_count)
                )
            ]
        except (OSError, pa.ArrowInvalid) as error:
            return [
                (
                    bucket,
                    key,
                    None,
                    None,
                    NOT_OPENED,
                    None,
                    f"{type(error).__name__}: {error}",
                )
            ]

    heads = materialize(
        _flat_map(
            _repartition_entries(listing.select(*OBJECT_KEY, "path")),
            root,
            try_read_head,
            _HEAD_SCHEMA,
        )
    )
    lines = heads.where(F.col("reason").isNull()).select(
        *OBJECT_KEY, "line_no", "line_text"
    )
    return lines, heads.where(F.col("reason").isNotNull()).drop("line_no", "line_text")


def read_all_lines(
    listing: DataFrame, root: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the listed files in full as ``file_lines``. Read errors are raised if Spark's task retries also fail.

    Files are read in splits of ``split_bytes``, and each line belongs to the split in which it starts. A first
    pass counts newlines in all but the last split of each file, so line numbers are assigned without persisting
    or shuffling the text. Arrow splits whole blocks into lines, and Spark validates their encoding.

    ``is_new`` is true for lines past the file's ``known_lines`` count, or for all lines if that column is absent.
    """

    def count_lines(files: fs.FileSystem, path: str, start: int) -> list[tuple]:
        blocks = _blocks(files, path, start, start + split_bytes)
        return [
            (path, start + split_bytes, sum(block.count(b"\n") for block in blocks))
        ]

    def read_split(
        files: fs.FileSystem, path: str, start: int, line_offset: int, *metadata: object
    ) -> Iterator[tuple]:
        for block in _blocks(files, path, start, start + split_bytes):
            normalized = block.replace(b"\r\n", b"\n").removesuffix(b"\n")
            lines = pc.split_pattern(pa.array([normalized], pa.binary()), b"\n")[0]
            yield *metadata, line_offset, lines
            line_offset += len(lines)

    split_starts = F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(split_bytes))
    splits = listing.where(F.col("size_bytes") > 0).withColumn(
        "start", F.explode(split_starts)
    )
    min_partitions = (
        listing.agg(F.zeroifnull(F.sum("size_bytes"))).first()[0] // SPLIT_BYTES
    )
    non_final_splits = splits.where(
        F.col("start") + split_bytes < F.col("size_bytes")
    ).select("path", "start")
    line_counts = _flat_map(
        _repartition_entries(non_final_splits, min_partitions),
        root,
        count_lines,
        "path string, start bigint, count bigint",
    )
    line_offsets = line_counts.withColumn(
        "before", F.sum("count").over(Window.partitionBy("path").orderBy("start"))
    )
    known_lines = (
        F.col("known_lines")
        if "known_lines" in listing.columns
        else F.lit(0).alias("known_lines")
    )
    splits_with_offsets = splits.join(line_offsets, ["path", "start"], "left").select(
        "path", "start", "before", *OBJECT_KEY, known_lines
    )
    blocks = _flat_map(
        _repartition_entries(splits_with_offsets.fillna(0), min_partitions),
        root,
        read_split,
        _BLOCK_SCHEMA,
        _BATCH_BLOCKS,
    )
    line_no = F.col("lines_before") + F.col("place") + 1
    return blocks.select("*", F.posexplode("lines").alias("place", "line")).select(
        *OBJECT_KEY,
        line_no.alias("line_no"),
        F.try_validate_utf8(F.col("line").cast("string")).alias("line_text"),
        (line_no > F.col("known_lines")).alias("is_new"),
    )


def _base_path(root: str) -> str:
    return fs.FileSystem.from_uri(_absolute_path(root))[1].rstrip("/")


def _absolute_path(root: str) -> str:
    return root if urlsplit(root).scheme else os.path.abspath(root)


def _list_entries(
    files: fs.FileSystem, path: str, is_folder: bool, *details: object, recursive: bool
) -> Iterator[tuple]:
    """Yield a directory's entries, or a file entry unchanged. Local directories are streamed to bound memory use."""
    if not is_folder:
        yield path, is_folder, *details
    elif isinstance(files, fs.LocalFileSystem):
        with os.scandir(path) as dir_entries:
            while page := [entry.path for entry in islice(dir_entries, _BATCH_ROWS)]:
                for entry in files.get_file_info(page):
                    if recursive and entry.type == fs.FileType.Directory:
                        yield from _list_entries(
                            files, entry.path, True, recursive=True
                        )
                    elif entry.type != fs.FileType.NotFound:
                        yield entry.path, not entry.is_file, entry.size, entry.mtime
    else:
        for entry in files.get_file_info(fs.FileSelector(path, recursive=recursive)):
            yield entry.path, not entry.is_file, entry.size, entry.mtime


def _read_with_retries(read: Callable[[], list[tuple]]) -> list[tuple]:
    for delay in _RETRY_DELAYS_S:
        try:
            return read()
        except _NON_RETRYABLE_ERRORS:
            raise
        except OSError:
            time.sleep(delay)
    return read()


def _read_head(files: fs.FileSystem, path: str, row_count: int) -> list[tuple]:
    if ".." in path.split("/"):
        raise PermissionError(f"{path} leads out of its folder")
    with files.open_input_file(path) as raw, io.BufferedReader(raw) as stream:
        lines = map(_decode_line, stream)
        header = next(lines, "")
        header_text = header and header.removeprefix(BYTE_ORDER_MARK)
        column_count = _field_count(header_text)
        if not column_count:
            reason = (
                UNDECODABLE if header_text is None else BROKEN if header_text else EMPTY
            )
            return [(None, None, reason, raw.size(), _HEADER_ERRORS[reason])]
        rows = (
            (line_no, line)
            for line_no, line in enumerate(lines, 2)
            if 0 < _field_count(line) <= column_count
        )
        return [
            (*line, None, None, None)
            for line in chain([(1, header)], islice(rows, row_count))
        ]


def _blocks(files: fs.FileSystem, path: str, start: int, end: int) -> Iterator[bytes]:
    """Yield blocks of the complete lines that start in the byte range ``[start, end)``."""
    with io.BufferedReader(files.open_input_file(path), _BLOCK_BYTES) as stream:
        position = stream.seek(start - 1) + len(stream.readline()) if start else 0
        while position < end and (
            block := stream.read(min(_BLOCK_BYTES, end - position))
        ):
            block += b"" if block.endswith(b"\n") else stream.readline()
            position += len(block)
            yield block


def _decode_line(raw_line: bytes) -> str | None:
    try:
        return raw_line.removesuffix(b"\n").removesuffix(b"\r").decode()
    except UnicodeDecodeError:
        return None


def _field_count(line: str | None) -> int:
    """Count fields like ``csv_text.field_count``, returning 0 for a null, empty or malformed line."""
    is_valid_record = line and re.match(WELL_FORMED_WITH_COMMA, f"{line},")
    return len(re.findall(FIELD_WITH_COMMA, f"{line},")) if is_valid_record else 0


def _repartition_entries(entries: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Repartition entries across all cores, since Spark would underestimate the work from their small size."""
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    return entries.repartition(max(parallelism, min_partitions), *entries.columns)


def _flat_map(
    df: DataFrame,
    root: str,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    batch_rows: int = _BATCH_ROWS,
) -> DataFrame:
    """Call ``func`` with the file system and each row's values, and emit the results as Arrow batches."""
    location = _absolute_path(root)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = fs.FileSystem.from_uri(location)[0]
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(files, *row.values())
        )
        while chunk := list(islice(results, batch_rows)):
            yield pa.record_batch(
                list(
                    map(_to_arrow_array, zip(*chunk, strict=True), arrow_schema.types)
                ),
                arrow_schema,
            )

    return df.mapInArrow(map_batches, schema)


def _to_arrow_array(values: tuple, kind: pa.DataType) -> pa.Array:
    """Build an Arrow array. List values are already Arrow scalars and are concatenated without Python conversion."""
    if pa.types.is_list(kind):
        return pa.concat_arrays([pa.repeat(value, 1) for value in values]).cast(kind)
    return pa.array(values, kind)
