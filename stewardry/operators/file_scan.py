"""Full file scans for line validation and column profiling.

Lines are never joined to their header. They are aggregated by field count, and groups with more fields
than the header are filtered out after aggregation, when the data is small. Cells are evaluated
map-side, so only a compact ``digest`` of each cell is shuffled.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.functions import csv_text
from stewardry.functions.text import first_matching_label
from stewardry.operators import file_schema
from stewardry.operators.relational import explode_numbered, skew_join
from stewardry.sources.schemas import OBJECT_KEY

COLUMN_KEY = [*OBJECT_KEY, "column_no"]

LINE_CLASSES = ("undecodable", "empty", "broken", "unchecked", "long", "short", "good")
QUARANTINED_CLASSES = ("undecodable", "broken", "long")

_CHUNK_LINES = 2048
_FILE_HASH_COLUMNS = ["file_high", "file_low"]


class Measure(NamedTuple):
    """A partial aggregate over a column's ``digest`` values, and the function that merges the partial results."""

    partial: Column
    merge: Callable[[str], Column]


def count_where(condition: Column) -> Measure:
    """Return a measure that counts the cells matching a condition."""
    return Measure(F.count_if(condition), lambda name: F.zeroifnull(F.sum(name)))


def pack_flags(conditions: Iterable[Column]) -> Column:
    """Pack conditions into a bitmask, with the first condition in the least significant bit."""
    return reduce(
        add,
        (
            F.when(condition, 1 << bit).otherwise(0)
            for bit, condition in enumerate(conditions)
        ),
    )


def count_flags(names: Iterable[str]) -> dict[str, Measure]:
    """Return a count measure per flag, for a digest whose low bits come from ``pack_flags``."""
    return {
        name: count_where(F.bit_get("digest", F.lit(bit)) == 1)
        for bit, name in enumerate(names)
    }


def compute_column_statistics(
    lines: DataFrame,
    digest_fn: Callable[[Column], Column],
    measures: Mapping[str, Measure],
    *,
    sample_rows: int | None = None,
    columns: DataFrame | None = None,
) -> DataFrame:
    """Compute the measures for each column of each readable file, over all data rows or a random sample.

    Measures aggregate ``digest_fn(cell)``, or null for a missing cell.
    ``value_count`` is the number of non-missing cells and ``row_count`` is the number of rows measured.
    Pass the output of ``explode_header_columns`` as ``columns`` to save a scan. Any extra columns are preserved.
    """
    if columns is None:
        columns = file_schema.explode_header_columns(
            file_schema.parse_file_headers(lines)
        )
    counts = {
        "cell_count": count_where(F.lit(True)),
        "value_count": count_where(F.col("digest").isNotNull()),
    }
    measures = counts | dict(measures)
    digests = _cell_digests(digest_fn).alias("digests")
    if sample_rows is None:
        records = _chunk_records(lines, digests)
    else:
        records = _sample_data_rows(lines, sample_rows).select(
            *_FILE_HASH_COLUMNS, digests
        )
    partials = (
        explode_numbered(
            records.withColumn("width", F.size("digests")),
            "digests",
            "column_no",
            "digest",
        )
        .groupBy(*_FILE_HASH_COLUMNS, "column_no", "width")
        .agg(*(measure.partial.alias(name) for name, measure in measures.items()))
    )
    fits_header = F.col("width") <= F.col("column_count")
    merged = (
        _with_file_hash(columns)
        .join(partials, [*_FILE_HASH_COLUMNS, "column_no"], "left")
        .withColumns({name: F.when(fits_header, F.col(name)) for name in measures})
        .groupBy(*_FILE_HASH_COLUMNS, *columns.columns)
        .agg(*(measure.merge(name).alias(name) for name, measure in measures.items()))
    )
    # Every data row has a cell in the first column, so the maximum cell count equals the row count.
    row_count = F.max("cell_count").over(Window.partitionBy(*_FILE_HASH_COLUMNS))
    return merged.withColumn("row_count", row_count).drop(
        "cell_count", "column_count", *_FILE_HASH_COLUMNS
    )


def profile_columns(lines: DataFrame) -> DataFrame:
    """Compute exact counts, maximum length and a HyperLogLog distinct count estimate for each column."""
    measures = {
        "max_length": Measure(F.max(F.length("digest")), F.max),
        "sketch": Measure(F.hll_sketch_agg("digest"), F.hll_union_agg),
    }
    # Use the cell value as its own digest, since a hash would be no smaller than most values.
    return compute_column_statistics(lines, lambda cell: cell, measures).select(
        *COLUMN_KEY,
        "column_name",
        "value_count",
        _missing_count(),
        "max_length",
        F.least(F.hll_sketch_estimate("sketch"), "value_count").alias(
            "approx_distinct"
        ),
    )


def find_type_mismatches(lines: DataFrame) -> DataFrame:
    """Return the columns whose type over the full file differs from the type inferred from its first rows."""
    sampled = file_schema.explode_schema_columns(
        file_schema.infer_file_schemas(lines)
    ).drop("samples")
    measures = {"kinds": Measure(F.bit_or("digest"), F.bit_or)}
    statistics = compute_column_statistics(
        lines,
        lambda cell: csv_text.infer_cell_type(cell).cast("byte"),
        measures,
        columns=sampled,
    )
    missing_flag = F.when(_missing_count() > 0, csv_text.MISSING).otherwise(0)
    compared = statistics.select(
        *COLUMN_KEY,
        "column_name",
        F.col("inferred_type").alias("sample_type"),
        csv_text.type_name(F.zeroifnull("kinds").bitwiseOR(missing_flag)).alias(
            "full_type"
        ),
        "row_count",
        _missing_count(),
    )
    return compared.filter(F.col("sample_type") != F.col("full_type"))


def count_line_shapes(lines: DataFrame) -> DataFrame:
    """Return one row per file and line ``shape``, with its ``line_class`` and ``line_count``.

    Headers are not counted, but a header-only file still produces a row.
    """
    shape_counts = lines.groupBy(*OBJECT_KEY, _line_shape()).agg(
        F.count_if(F.col("line_no") > 1).alias("line_count"),
        F.bool_or(F.col("line_no") == 1).alias("has_header"),
    )
    width = F.col("shape").try_cast("int")
    with_header_width = shape_counts.withColumn(
        "column_count",
        F.max(F.when(F.col("has_header"), width)).over(Window.partitionBy(*OBJECT_KEY)),
    )
    column_count = F.col("column_count")
    width_class = first_matching_label(
        {
            "unchecked": column_count.isNull(),
            "long": width > column_count,
            "short": width < column_count,
        },
        "good",
    )
    return with_header_width.select(
        *OBJECT_KEY,
        "shape",
        column_count.isNotNull().alias("readable"),
        F.when(width.isNull(), F.col("shape"))
        .otherwise(width_class)
        .alias("line_class"),
        "line_count",
    )


def count_line_classes(shapes: DataFrame) -> DataFrame:
    """Aggregate the output of ``count_line_shapes`` to one row per file, with a line count for each class."""
    class_counts = [
        F.sum(
            F.when(F.col("line_class") == name, F.col("line_count")).otherwise(0)
        ).alias(f"{name}_lines")
        for name in LINE_CLASSES
    ]
    return shapes.groupBy(*OBJECT_KEY, "readable").agg(
        F.sum("line_count").alias("line_count"), *class_counts
    )


def find_rejected_lines(lines: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return the lines that a load would reject, each with its ``reason``."""
    rejected_shapes = shapes.filter(F.col("line_class").isin(*QUARANTINED_CLASSES))
    reasons = rejected_shapes.select(
        *OBJECT_KEY, "shape", F.col("line_class").alias("reason")
    )
    line_shapes = lines.filter(F.col("line_no") > 1).select(
        *OBJECT_KEY, "line_no", _line_shape()
    )
    return skew_join(line_shapes, reasons, [*OBJECT_KEY, "shape"]).drop("shape")


def _with_file_hash(df: DataFrame) -> DataFrame:
    """Add a 128-bit hash of the file key. Grouping cells by it is almost twice as fast as by two string columns."""
    return df.withColumns(
        {name: F.xxhash64(F.lit(name), *OBJECT_KEY) for name in _FILE_HASH_COLUMNS}
    )


def _chunk_records(lines: DataFrame, digests: Column) -> DataFrame:
    """Return the digests of non-header records, repartitioned by file and chunk.

    Regardless of the input partitioning, each chunk's cells are then pre-aggregated to one row per column
    before the next shuffle, and a large file is distributed across many tasks.
    """
    records = _with_file_hash(
        lines.filter(
            (F.col("line_no") > 1) & csv_text.is_valid_record(F.col("line_text"))
        )
    )
    chunk = F.floor(F.col("line_no") / _CHUNK_LINES).alias("chunk")
    return records.select(*_FILE_HASH_COLUMNS, chunk, digests).repartition(
        *_FILE_HASH_COLUMNS, "chunk"
    )


def _sample_data_rows(lines: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` data rows per readable file, uniformly and deterministically by hash.

    Each task first selects candidates *per field count*, which include the final sample for any header
    width, and only those are shuffled. The header sorts first so its width can be used to filter the rest.
    """
    is_header = F.col("line_no") == 1
    hashed_lines = _with_file_hash(lines.filter(F.col("line_no") >= 1)).select(
        *_FILE_HASH_COLUMNS,
        "line_text",
        csv_text.field_count(file_schema.line_content()).alias("width"),
        F.when(~is_header, F.xxhash64(*_FILE_HASH_COLUMNS, "line_no")).alias("lot"),
    )
    sort_key, width = F.col("lot"), F.col("width")
    width_window = Window.partitionBy(*_FILE_HASH_COLUMNS, width).orderBy(
        sort_key.asc_nulls_first()
    )
    candidates = hashed_lines.withColumn(
        "place", F.row_number().over(width_window)
    ).filter(F.col("place") <= sample_size + 1)

    running_window = (
        Window.partitionBy(*_FILE_HASH_COLUMNS)
        .orderBy(sort_key.asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_data_row = sort_key.isNotNull() & (
        width <= F.max(F.when(sort_key.isNull(), width)).over(running_window)
    )
    ranked = candidates.withColumn("is_row", is_data_row).withColumn(
        "place", F.count_if("is_row").over(running_window)
    )
    return ranked.filter(F.col("is_row") & (F.col("place") <= sample_size))


def _cell_digests(digest_fn: Callable[[Column], Column]) -> Column:
    cells = F.transform(csv_text.fields(F.col("line_text")), csv_text.cell_value)
    return F.transform(cells, lambda cell: F.when(cell.isNotNull(), digest_fn(cell)))


def _line_shape() -> Column:
    """Return the ``shape`` used to classify a line: its field count, or an error label if it cannot be parsed."""
    text = F.col("line_text")
    error_label = first_matching_label(
        {"undecodable": text.isNull(), "empty": text == ""}, "broken"
    )
    return F.coalesce(
        csv_text.field_count(file_schema.line_content()).cast("string"), error_label
    ).alias("shape")


def _missing_count() -> Column:
    return (F.col("row_count") - F.col("value_count")).alias("missing_count")
