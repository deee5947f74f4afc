"""PII detection in data values: email addresses, phone and card numbers. Scans output only counts, never values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions import pii_names
from stewardry.functions.pii_values import (
    VALUE_TYPES,
    has_match,
    is_flagged,
    match_count,
)
from stewardry.functions.text import join_non_null, matching_labels
from stewardry.operators import file_schema
from stewardry.operators.file_scan import (
    COLUMN_KEY,
    compute_column_statistics,
    count_flags,
    pack_flags,
)
from stewardry.sources.schemas import OBJECT_KEY

# Number of data rows to sample from each file.
SCAN_SAMPLE_ROWS = 200


def scan_columns(
    lines: DataFrame,
    *,
    sample_rows: int | None = None,
    columns: DataFrame | None = None,
) -> DataFrame:
    """Count the cells matching each PII type with ``compute_column_statistics``, and add the ``flagged_types``."""

    def encode_pii_flags(cell: Column) -> Column:
        return pack_flags(has_match(cell, pii_type) for pii_type in VALUE_TYPES).cast(
            "byte"
        )

    counts = count_flags(f"{pii_type}_count" for pii_type in VALUE_TYPES)
    flags = {
        pii_type: is_flagged(F.col(f"{pii_type}_count"), F.col("value_count"))
        for pii_type in VALUE_TYPES
    }
    column_stats = compute_column_statistics(
        lines, encode_pii_flags, counts, sample_rows=sample_rows, columns=columns
    )
    return column_stats.withColumn("flagged_types", matching_labels(flags))


def scan_sample(lines: DataFrame, rows_per_file: int = SCAN_SAMPLE_ROWS) -> DataFrame:
    """Return each PII type's match rate per file column, based on a uniform sample of the file's data rows."""
    column_stats = scan_columns(lines, sample_rows=rows_per_file)
    match_rates = [
        _share(pii_type).alias(f"{pii_type}_share") for pii_type in VALUE_TYPES
    ]
    return column_stats.select(
        *COLUMN_KEY, F.col("row_count").alias("sample_rows"), *match_rates
    )


def find_hidden_pii(lines: DataFrame) -> DataFrame:
    """Return one row per file column and PII type detected in the column's values but not in its name."""
    headers = file_schema.parse_file_headers(lines).withColumn(
        "file_bits", pii_names.detect_type_bits(join_non_null("header"))
    )
    column_stats = scan_columns(
        lines, columns=file_schema.explode_header_columns(headers)
    )
    flagged_columns = column_stats.withColumn("pii_type", F.explode("flagged_types"))
    match_rates = F.create_map(
        *(expr for name in VALUE_TYPES for expr in (F.lit(name), _share(name)))
    )
    pii_type = F.col("pii_type")
    findings = flagged_columns.withColumn(
        "name_bits", pii_names.detect_type_bits("column_name")
    ).select(
        *COLUMN_KEY,
        pii_type,
        "column_name",
        match_rates[pii_type].alias("match_share"),
        pii_names.decode_type_bits(F.col("name_bits")).alias("name_types"),
        (
            ~F.array_contains(pii_names.decode_type_bits(F.col("file_bits")), pii_type)
        ).alias("file_missed"),
    )
    return findings.filter(~F.array_contains("name_types", pii_type))


def scan_raw_lines(lines: DataFrame) -> DataFrame:
    """Count the non-header lines containing each PII type, per file. Supports streaming."""
    text = F.col("line_text")
    line_flags = lines.filter((F.col("line_no") > 1) & (text != "")).select(
        *OBJECT_KEY,
        "line_no",
        *(has_match(text, pii_type).alias(pii_type) for pii_type in VALUE_TYPES),
    )
    return line_flags.groupBy(*OBJECT_KEY).agg(
        F.count("*").alias("line_count"),
        *(F.count_if(pii_type).alias(f"{pii_type}_lines") for pii_type in VALUE_TYPES),
        F.min(F.when(F.greatest(*VALUE_TYPES), F.col("line_no"))).alias(
            "first_hit_line"
        ),
    )


def scan_free_text(texts: DataFrame) -> DataFrame:
    """Count matches of each PII type in ``text``, grouped by the other columns. Groups with no matches are omitted."""
    group_columns = [name for name in texts.columns if name != "text"]
    counts = {
        f"{pii_type}_count": match_count(F.col("text"), pii_type)
        for pii_type in VALUE_TYPES
    }
    # Explode a zero- or one-element array to drop texts without PII before the shuffle. A row filter would scan twice.
    nonzero_counts = F.filter(
        F.array(F.struct(*(count.alias(name) for name, count in counts.items()))),
        lambda row: sum(row[name] for name in counts) > 0,
    )
    matches = texts.select(*group_columns, F.inline(nonzero_counts))
    return matches.groupBy(*group_columns).agg(
        *(F.sum(name).alias(name) for name in counts)
    )


def _share(pii_type: str) -> Column:
    return F.try_divide(f"{pii_type}_count", "value_count")
