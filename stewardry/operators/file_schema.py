"""Header parsing, row sampling and schema inference for many CSV files at once.

A file is *readable* if its header (line 1) is present, non-empty and well-formed. A *data row* is any
later line that is non-empty, well-formed and has no more fields than the header.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.functions import csv_text
from stewardry.operators.relational import explode_numbered, skew_join
from stewardry.sources.schemas import OBJECT_KEY
from stewardry.sources.scratch import materialize_counting

# Number of data rows used for type inference, and number of their values kept as examples.
SAMPLE_ROWS = 5
SAMPLE_VALUES = 3

# Broadcast threshold for file keys, in bytes.
BROADCAST_BYTES = 32 << 20

# Files are scanned incrementally up to each of these line numbers, and then to the end.
_SEARCH_DEPTHS = (8, 1024)

# Maximum number of object keys in an IN filter, which is pushed down so the reader can skip data.
_MAX_PUSHDOWN_KEYS = 500

_ROW_OVERHEAD_BYTES = 64


def line_content() -> Column:
    """Return the line text, stripping the byte order mark from header lines."""
    line = F.col("line_text")
    return F.when(
        F.col("line_no") == 1, csv_text.strip_byte_order_mark(line)
    ).otherwise(line)


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per readable file, with its column names in ``header``."""
    header_lines = lines.filter(
        (F.col("line_no") == 1) & csv_text.is_valid_record(line_content())
    )
    return header_lines.select(
        *OBJECT_KEY, csv_text.fields(line_content()).alias("header")
    )


def explode_header_columns(headers: DataFrame) -> DataFrame:
    """Explode headers to one row per field, with ``column_no``, ``column_name`` and the file's ``column_count``."""
    with_counts = headers.withColumn("column_count", F.array_size("header"))
    return explode_numbered(with_counts, "header", "column_no", "column_name").drop(
        "header"
    )


def infer_file_schemas(
    lines: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Infer one schema per readable file from its first five data rows, wherever they occur in the file.

    ``header`` lists the column names, ``sample_rows`` counts the rows used, and ``columns`` has one
    ``struct<column_name, inferred_type, samples>`` per column.

    Nearly all files have enough data rows in their leading lines, so only those are parsed and shuffled
    at first. Most files with an incomplete sample have no more lines, which the key columns show without
    reading any text. Only the remaining files are scanned further, until their samples are complete.
    """
    is_incomplete = F.size("rows") < SAMPLE_ROWS
    sampled, key_bytes = materialize_counting(
        _get_leading_rows(lines), F.when(is_incomplete, _key_bytes())
    )
    incomplete_files = sampled.filter(is_incomplete).select(
        *OBJECT_KEY,
        F.size("header").alias("column_count"),
        (SAMPLE_ROWS - F.size("rows")).alias("lacking"),
    )
    for additional_rows in (
        _scan_line_ranges(
            lines, incomplete_files, may_broadcast=key_bytes <= broadcast_bytes
        )
        if key_bytes
        else ()
    ):
        rows = F.slice(
            F.concat("rows", F.coalesce("further_rows", F.array())), 1, SAMPLE_ROWS
        )
        sampled = (
            sampled.join(additional_rows, OBJECT_KEY, "left")
            .withColumn("rows", rows)
            .drop("further_rows")
        )
    return sampled.select(
        *OBJECT_KEY,
        "header",
        F.size("rows").cast("bigint").alias("sample_rows"),
        F.transform("header", _inferred_column).alias("columns"),
    )


def explode_schema_columns(schemas: DataFrame) -> DataFrame:
    """Explode the output of ``infer_file_schemas`` to one row per column, with the file's ``column_count``."""
    with_counts = schemas.withColumn("column_count", F.array_size("header"))
    columns = explode_numbered(with_counts, "columns", "column_no", "column")
    return columns.select(*OBJECT_KEY, "column_count", "column_no", "column.*")


def with_headers(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each object's ``header``, which is null if it has no readable file."""
    return objects.join(parse_file_headers(lines), OBJECT_KEY, "left")


def with_schemas(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the columns from ``infer_file_schemas``, which are null for objects with no readable file."""
    return objects.join(infer_file_schemas(lines), OBJECT_KEY, "left")


def _key_bytes() -> Column:
    return sum(map(F.octet_length, OBJECT_KEY), _ROW_OVERHEAD_BYTES)


def _parse_sorted_records() -> Column:
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    return F.transform(sorted_lines, csv_text.fields)


def _get_leading_rows(lines: DataFrame) -> DataFrame:
    """Return each readable file's ``header`` and the data ``rows`` sampled from its leading lines."""
    leading_lines = lines.filter(
        F.col("line_no").between(1, _SEARCH_DEPTHS[0])
    ).withColumn("line_text", line_content())
    files = (
        leading_lines.filter(csv_text.is_valid_record(F.col("line_text")))
        .groupBy(*OBJECT_KEY)
        .agg(
            F.min("line_no").alias("first_line"),
            _parse_sorted_records().alias("records"),
        )
    )
    header = F.col("records")[0]
    rows = F.filter(
        "records",
        lambda record, index: (index > 0) & (F.size(record) <= F.size(header)),
    )
    sample = F.slice(rows, 1, SAMPLE_ROWS).alias("rows")
    return files.filter(F.col("first_line") == 1).select(
        *OBJECT_KEY, header.alias("header"), sample
    )


def _scan_line_ranges(
    lines: DataFrame, incomplete_files: DataFrame, may_broadcast: bool
) -> Iterator[DataFrame]:
    """Yield ``further_rows`` for successive line ranges while any file has an incomplete sample and unread lines."""

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if may_broadcast else df

    line_no = F.col("line_no")
    remaining_by_file = (
        lines.filter(line_no > _SEARCH_DEPTHS[0])
        .join(maybe_broadcast(incomplete_files), OBJECT_KEY)
        .groupBy(*incomplete_files.columns)
    )
    files, file_count = materialize_counting(
        remaining_by_file.agg(F.max(line_no).alias("last_line"))
    )
    for previous_end, range_end in pairwise([*_SEARCH_DEPTHS, sys.maxsize]):
        if not file_count:
            return
        range_lines = lines.filter(line_no.between(previous_end + 1, range_end))
        if file_count <= _MAX_PUSHDOWN_KEYS:
            range_lines = range_lines.filter(
                F.col("object_key").isin([file.object_key for file in files.collect()])
            )
        scanned = files.join(
            _get_additional_rows(range_lines, maybe_broadcast(files)),
            OBJECT_KEY,
            "left",
        )
        scanned = scanned.withColumn(
            "lacking", F.col("lacking") - F.zeroifnull(F.array_size("further_rows"))
        )
        is_pending = (F.col("lacking") > 0) & (F.col("last_line") > range_end)
        scanned, file_count = materialize_counting(scanned, is_pending)
        yield scanned.select(*OBJECT_KEY, "further_rows")
        files = scanned.filter(is_pending).drop("further_rows")


def _get_additional_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return each file's first data rows in ``lines``. ``files`` must include ``column_count``."""
    fits_header = csv_text.field_count(F.col("line_text")) <= F.col("column_count")
    rows = skew_join(lines, files, OBJECT_KEY).filter(fits_header)
    ranked = rows.withColumn(
        "place", F.row_number().over(Window.partitionBy(*OBJECT_KEY).orderBy("line_no"))
    )
    first_rows = ranked.filter(F.col("place") <= SAMPLE_ROWS)
    return first_rows.groupBy(*OBJECT_KEY).agg(
        _parse_sorted_records().alias("further_rows")
    )


def _inferred_column(name: Column, index: Column) -> Column:
    cells = F.transform("rows", lambda row: csv_text.cell_value(F.get(row, index)))
    inferred_type = F.aggregate(
        cells,
        F.lit(0),
        lambda acc, cell: acc.bitwiseOR(csv_text.infer_cell_type(cell)),
        csv_text.type_name,
    )
    samples = F.slice(F.array_compact(cells), 1, SAMPLE_VALUES)
    return F.struct(
        name.alias("column_name"),
        inferred_type.alias("inferred_type"),
        samples.alias("samples"),
    )
