"""Queries for CSV object discovery, schema inference and profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import views
from stewardry.functions import schema_text
from stewardry.functions.text import item_count, join_non_null
from stewardry.operators import catalog, discovery, file_scan, file_schema
from stewardry.settings import DEFAULTS, Settings
from stewardry.sources.estate import Estate
from stewardry.sources.schemas import OBJECT_KEY


def object_discovery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one metadata record per CSV object from its latest listing."""
    estate = Estate(spark, data_dir, settings)
    return discovery.build_object_records(estate.listings, settings.store_suffix)


def csv_schema_inference(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each file column's name, inferred type and first three values, based on the first five data rows."""
    estate = Estate(spark, data_dir, settings)
    columns = file_schema.explode_schema_columns(
        file_schema.infer_file_schemas(estate.lines)
    )
    return columns.withColumn("sample_values", join_non_null("samples")).drop(
        "samples", "column_count"
    )


def object_schema_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build long and short schema descriptions per CSV object. Unreadable objects are kept with an error message."""
    estate = Estate(spark, data_dir, settings)
    columns = F.col("columns")
    return views.object_schemas(estate).select(
        *OBJECT_KEY,
        columns.isNotNull().alias("readable"),
        item_count(columns).alias("column_count"),
        F.zeroifnull("sample_rows").alias("sample_rows"),
        F.when(
            columns.isNull(), "The header line is missing, empty, not UTF-8 or broken"
        ).alias("error_message"),
        schema_text.format_schema_description(columns).alias("description"),
        schema_text.short_description(columns).alias("short_description"),
    )


def recorded_schema_parse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the column names and types recorded in the descriptions of cataloged objects."""
    estate = Estate(spark, data_dir, settings)
    return catalog.extract_recorded_schemas(estate.assets)


def schema_drift_detection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect column additions, removals and type changes since each file's schema was recorded."""
    estate = Estate(spark, data_dir, settings)
    return catalog.detect_schema_drift(
        views.get_readable_schemas(estate), estate.assets
    )


def full_file_type_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find columns whose type, inferred from five rows, does not fit the full file and would fail a load."""
    estate = Estate(spark, data_dir, settings)
    return file_scan.find_type_mismatches(estate.lines)


def approx_column_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile every file column, using approximate distinct counts to detect identifiers."""
    estate = Estate(spark, data_dir, settings)
    return file_scan.profile_columns(estate.lines)
