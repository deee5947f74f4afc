"""CSV parsing and type inference for lines whose schema is not known in advance.

Fields are comma-separated. A field that starts with a quote runs to its closing quote and escapes quotes
by doubling them; other quotes are literal. A line is *malformed* if a quoted field is unterminated, or is
followed by anything but a comma or the end of the line. ``from_csv`` is unsuitable because it requires a
single schema for all lines and accepts malformed ones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stewardry.functions.text import first_matching_label

BYTE_ORDER_MARK = "\ufeff"

# Cell values treated as null.
MISSING_VALUES = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN")

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
FIELD_WITH_COMMA = r'("(?:[^"]++|"")*+"|(?!")[^,]*+),'
WELL_FORMED_WITH_COMMA = rf"\A(?:{FIELD_WITH_COMMA})++(?![\s\S])"

_INTEGER_TEXT = r"\A[+-]?\d{1,18}\z"
_DECIMAL_TEXT = r"\A[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_BOOLEAN_TEXT = r"(?i)\A(?:true|false)\z"

# One bit flag per cell type, so a column's types can be aggregated with a bitwise OR.
MISSING = 1
INTEGER = 2
DECIMAL = 4
BOOLEAN = 8
TEXT = 16


def strip_byte_order_mark(line: Column) -> Column:
    """Remove one leading byte order mark, if present."""
    return F.when(line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2))).otherwise(
        line
    )


def is_valid_record(line: Column) -> Column:
    """Check whether the line is non-empty and well-formed."""
    return (line != "") & (
        ~line.contains('"') | _append_comma(line).rlike(WELL_FORMED_WITH_COMMA)
    )


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    raw_fields = F.regexp_extract_all(_append_comma(record), F.lit(FIELD_WITH_COMMA))
    return F.when(record.contains('"'), raw_fields).otherwise(F.split(record, ","))


def unquoted(field: Column) -> Column:
    """Unquote and unescape a raw field, leaving unquoted fields unchanged."""
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def fields(record: Column) -> Column:
    """Parse a record into an array of unquoted field values."""
    return F.transform(split_raw_fields(record), unquoted)


def field_count(line: Column) -> Column:
    """Return the number of fields in a line, or null if the line is null, empty or malformed."""
    return F.when(is_valid_record(line), F.size(split_raw_fields(line)))


def cell_value(value: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~value.isin(*MISSING_VALUES), value)


def infer_cell_type(cell: Column) -> Column:
    """Return the type flag for a cell. Missing values must already be converted to null."""
    return (
        F.when(cell.isNull(), MISSING)
        .when(cell.rlike(_INTEGER_TEXT), INTEGER)
        .when(cell.rlike(_DECIMAL_TEXT), DECIMAL)
        .when(cell.rlike(_BOOLEAN_TEXT), BOOLEAN)
        .otherwise(TEXT)
    )


def type_name(kinds: Column) -> Column:
    """Map a bitmask of cell types to a dtype name. As in pandas, missing values promote integers to floats."""
    is_numeric = (kinds != 0) & (kinds.bitwiseAND(BOOLEAN | TEXT) == 0)
    return first_matching_label(
        {"int64": kinds == INTEGER, "float64": is_numeric, "bool": kinds == BOOLEAN},
        "object",
    )


def _append_comma(line: Column) -> Column:
    return F.concat(line, F.lit(","))
