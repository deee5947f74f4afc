"""Derive column-level lineage from source to file to warehouse by case-insensitive name matching.

``matches`` inputs are rows from ``table_lineage.match_tables`` that include the file's ``header``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.functions import schema_text
from stewardry.functions.attributes import column_sort_key, is_active
from stewardry.functions.text import ColumnOrName, item_count, render
from stewardry.operators.relational import last_per_key, skew_join
from stewardry.operators.table_lineage import (
    END_TO_END_NAME,
    SIDES,
    explode_by_side,
    has_both_tables,
)
from stewardry.sources.schemas import OBJECT_KEY

NO_MAPPING = "❌ No mapping"

# Templates for column process attributes. Placeholders refer to columns of ``column_links``.
_PROCESS_TEMPLATES = {
    "input_qn": "{source_qn}/{source_column}",
    "output_qn": "{warehouse_qn}/{warehouse_column}",
    "process_name": "{source_column} → {warehouse_column}",
    "parent_name": END_TO_END_NAME,
    "description": "Direct column lineage: {table_name}.{source_column} → {table_name}.{warehouse_column}"
    " (via S3 {object_key})",
    "sql_text": "-- Column mapping: {source_column} -> {warehouse_column} via S3 column {file_column}",
}

_MAX_SCHEMA_COLUMNS_SHOWN = 5
_MATCHED_OBJECT_COLUMNS = [*OBJECT_KEY, "table_name", "source_qn", "warehouse_qn"]


def get_keyed_columns(columns: DataFrame) -> DataFrame:
    """Return active catalog columns with their ``position`` and lowercased name as the join key ``column_key``."""
    return columns.filter(is_active()).withColumns(
        {"column_key": F.lower("column_name"), "position": column_sort_key()}
    )


def with_column_count(df: DataFrame, columns: DataFrame, side: str) -> DataFrame:
    """Add ``{side}_columns``, the number of active columns in the table ``{side}_qn``."""
    join_key = f"{side}_qn"
    count_column = f"{side}_columns"
    counts = (
        columns.filter(is_active())
        .groupBy(F.col("table_qn").alias(join_key))
        .agg(F.count("*").alias(count_column))
    )
    return skew_join(df, counts, [join_key], "left").fillna(0, [count_column])


def map_file_columns(matches: DataFrame, columns: DataFrame) -> DataFrame:
    """Return one row per matched object and source or warehouse column that also appears in its file."""
    return _join_shared_columns(matches, columns).select(
        *OBJECT_KEY,
        "column_id",
        "side",
        F.col("column_name").alias("table_column"),
        "file_column",
        "column_no",
    )


def trace_columns(matches: DataFrame, columns: DataFrame) -> DataFrame:
    """Return one row per matched object and source column that also appears in its file.

    ``warehouse_column`` is the last warehouse column with that name, or null. ``is_loaded`` indicates
    whether the warehouse table shares any column with the file.
    """
    is_warehouse = F.col("side") == "warehouse"
    last_warehouse_column = F.max_by(
        "column_name", F.when(is_warehouse, F.col("position"))
    )
    # Repartition by object so both windows share one shuffle. Each window partition covers at most one header.
    shared_columns = _join_shared_columns(matches, columns).repartition(*OBJECT_KEY)
    lineage = shared_columns.withColumns(
        {
            "warehouse_column": last_warehouse_column.over(
                Window.partitionBy(*OBJECT_KEY, "column_no")
            ),
            "is_loaded": F.bool_or(is_warehouse).over(Window.partitionBy(*OBJECT_KEY)),
        }
    )
    return lineage.filter(~is_warehouse).select(
        *_MATCHED_OBJECT_COLUMNS,
        F.col("column_id").alias("source_column_id"),
        F.col("column_name").alias("source_column"),
        "position",
        "file_column",
        "warehouse_column",
        "is_loaded",
    )


def column_links(matches: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the ``trace_columns`` rows with complete source-to-warehouse lineage."""
    return (
        trace_columns(matches, columns)
        .filter(F.col("warehouse_column").isNotNull())
        .drop("position", "is_loaded")
    )


def build_end_to_end_mapping(matches: DataFrame, columns: DataFrame) -> DataFrame:
    """Map source columns to warehouse columns for objects that share a column with both of their tables."""
    is_mapped = F.col("warehouse_column").isNotNull().alias("mapped")
    loaded = trace_columns(matches, columns).filter("is_loaded")
    return loaded.select(
        *OBJECT_KEY,
        "source_column_id",
        "source_column",
        "file_column",
        _warehouse_column_or_placeholder(),
        is_mapped,
    )


def build_column_processes(links: DataFrame) -> DataFrame:
    """Build one lineage process per source column in ``column_links``, using its last object by bucket and key."""
    attributes = [
        render(template).alias(name) for name, template in _PROCESS_TEMPLATES.items()
    ]
    return last_per_key(links, ["source_column_id"], OBJECT_KEY).select(
        "source_column_id", *attributes
    )


def describe_mappings(matches: DataFrame, columns: DataFrame) -> DataFrame:
    """Build a readable ``mapping_text`` per matched object. ``matches`` must include the file's full schema."""
    lineage_path = render(
        "{source_column} → {file_column} → {end}",
        end=_warehouse_column_or_placeholder(),
    )
    sorted_paths = F.sort_array(
        F.collect_list(F.struct("position", lineage_path.alias("text")))
    )["text"]
    lineage_paths = (
        trace_columns(matches, columns)
        .groupBy(*OBJECT_KEY, "is_loaded")
        .agg(sorted_paths.alias("trails"))
    )
    objects = matches.filter(has_both_tables())
    for side in SIDES:
        objects = with_column_count(objects, columns, side)
    mapping_text = F.concat_ws(
        "\n\n",
        render("Data lineage for {table_name} with detailed column mappings:"),
        F.when(
            F.col("is_loaded"), _format_section(F.lit("📊 COLUMN MAPPINGS:"), "trails")
        ),
        _schema_section(),
        _statistics_section(),
    )
    return objects.join(lineage_paths, OBJECT_KEY, "left").select(
        *OBJECT_KEY, mapping_text.alias("mapping_text")
    )


def _join_shared_columns(matches: DataFrame, columns: DataFrame) -> DataFrame:
    return skew_join(
        explode_by_side(_explode_file_columns(matches)),
        get_keyed_columns(columns),
        ["table_qn", "column_key"],
    )


def _explode_file_columns(matches: DataFrame) -> DataFrame:
    """Explode each matched object's header, deduplicating by ``column_key`` and keeping the last occurrence."""

    def build_entry(name: Column, index: Column) -> Column:
        return F.struct(
            F.lower(name).alias("column_key"),
            (index + 1).alias("column_no"),
            name.alias("file_column"),
        )

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~entry["column_key"].eqNullSafe(F.get("by_key", index + 1)["column_key"])

    sorted_headers = matches.filter(has_both_tables()).withColumn(
        "by_key", F.sort_array(F.transform("header", build_entry))
    )
    return sorted_headers.select(
        *_MATCHED_OBJECT_COLUMNS, F.inline(F.filter("by_key", is_last_occurrence))
    )


def _warehouse_column_or_placeholder() -> Column:
    return F.coalesce("warehouse_column", F.lit(NO_MAPPING)).alias("warehouse_column")


def _format_section(title: Column, *items: ColumnOrName) -> Column:
    """Format a title followed by one bullet per item or array element, skipping nulls."""
    return F.concat_ws("\n  • ", title, *items)


def _schema_section() -> Column:
    count = item_count("columns")
    preview = F.transform(
        F.slice("columns", 1, _MAX_SCHEMA_COLUMNS_SHOWN), schema_text.schema_entry
    )
    omitted_count = count - _MAX_SCHEMA_COLUMNS_SHOWN
    truncation_note = F.when(
        omitted_count > 0, render("... and {hidden} more columns", hidden=omitted_count)
    )
    return F.when(
        count > 0,
        _format_section(
            render("📄 S3 SCHEMA ({count} columns):", count=count),
            preview,
            truncation_note,
        ),
    )


def _statistics_section() -> Column:
    mapped_count = item_count("trails")
    # format_number uses half-even rounding, unlike format_string.
    match_rate = F.format_number(F.try_divide(mapped_count, "source_columns") * 100, 1)
    return _format_section(
        F.lit("📈 MAPPING STATISTICS:"),
        render("PostgreSQL columns: {source_columns}"),
        render("S3 columns: {count}", count=item_count("columns")),
        render("Snowflake columns: {warehouse_columns}"),
        render("Successfully mapped: {mapped}", mapped=mapped_count),
        F.when(mapped_count > 0, render("Match rate: {rate}%", rate=match_rate)),
    )
