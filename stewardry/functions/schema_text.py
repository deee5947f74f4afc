"""Format file schemas as catalog descriptions and parse them back.

A schema is an array of ``struct<column_name, inferred_type, samples>``, or null for an unreadable file.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stewardry.functions.names import mapping_table
from stewardry.functions.text import (
    split_comma_list,
    join_non_null,
    empty_to_null,
    null_to_empty,
    render,
    trimmed,
)

UNKNOWN_TYPE = "unknown"
_MAX_EXAMPLES = 2


def typed_name(column: Column) -> Column:
    """Format a column as ``name (type)``."""
    return render(
        "{name} ({type})", name=column["column_name"], type=column["inferred_type"]
    )


def schema_entry(column: Column) -> Column:
    """Format a column as ``name (type) [e.g., a, b]``, omitting the examples if there are none."""
    examples = empty_to_null(
        join_non_null(F.slice(column["samples"], 1, _MAX_EXAMPLES))
    )
    return F.concat(
        typed_name(column),
        null_to_empty(render(" [e.g., {examples}]", examples=examples)),
    )


def format_schema_description(columns: Column) -> Column:
    """Build the description for a new object asset, including its schema if available."""
    entries = join_non_null(F.transform(columns, schema_entry), "; ")
    schema_text = render(
        "\n\nSchema: {count} columns - {entries}",
        count=F.array_size(columns),
        entries=entries,
    )
    return F.concat(_format_heading(), null_to_empty(schema_text))


def short_description(columns: Column) -> Column:
    """Build a description that lists only the column names."""
    description = render(
        "Columns: {names}", names=join_non_null(columns["column_name"])
    )
    return F.when(columns.isNotNull(), description).otherwise(_format_heading())


def parse_schema_description(description: Column) -> Column:
    """Parse a full or short description into an array of ``struct<column_name, column_type>``.

    The text is not escaped, so a semicolon in an example value can be mistaken for an entry delimiter.
    """
    schema = _text_after(description, "Schema:")
    entries = F.when(
        schema.contains("columns -"), _text_after(schema, "columns -")
    ).otherwise(schema)
    typed_columns = F.transform(
        F.filter(F.split(entries, ";"), lambda entry: entry.contains("(")),
        lambda entry: _column_struct(
            F.substring_index(entry, "(", 1), F.regexp_extract(entry, r"\(([^()]*)", 1)
        ),
    )
    untyped_columns = F.transform(
        split_comma_list(_text_after(description, "Columns:")),
        lambda name: _column_struct(name, F.lit(UNKNOWN_TYPE)),
    )
    return F.when(description.contains("Schema:"), typed_columns).otherwise(
        untyped_columns
    )


def _format_heading() -> Column:
    return render("Data for table {table}", table=mapping_table())


def _text_after(text: Column, marker: str) -> Column:
    """Return the substring after the first marker, up to the next marker or the end of the string."""
    return F.split_part(text, F.lit(marker), F.lit(2))


def _column_struct(name: Column, type_name: Column) -> Column:
    return F.struct(
        trimmed(name).alias("column_name"), trimmed(type_name).alias("column_type")
    )
