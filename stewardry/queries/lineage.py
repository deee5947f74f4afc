"""Queries that infer lineage by name matching and audit the stored lineage."""

from pyspark.sql import DataFrame, SparkSession

from stewardry import views
from stewardry.operators import (
    catalog,
    column_lineage,
    discovery,
    lineage_upkeep,
    table_lineage,
)
from stewardry.settings import DEFAULTS, Settings
from stewardry.sources.estate import Estate
from stewardry.sources.scratch import materialize


def lineage_table_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each CSV object to its source and warehouse tables by name, or report why lineage is skipped."""
    estate = Estate(spark, data_dir, settings)
    return table_lineage.match_tables(
        discovery.list_csv_objects(estate.listings), estate.assets, settings
    )


def table_lineage_processes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the end-to-end, extract and load processes linking source tables, objects and warehouse tables."""
    estate = Estate(spark, data_dir, settings)
    objects = catalog.reconcile(
        discovery.list_csv_objects(estate.listings),
        estate.assets,
        settings.store_suffix,
    )
    matches = table_lineage.match_tables(objects, estate.assets, settings)
    return table_lineage.build_table_processes(matches, settings.lineage_connection)


def file_column_mapping(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each file's columns to its source and warehouse table columns by case-insensitive name."""
    estate = Estate(spark, data_dir, settings)
    return column_lineage.map_file_columns(
        views.get_matched_objects(estate), estate.columns
    )


def end_to_end_column_map(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trace each source column through the file to the warehouse, reporting the last stage it reaches."""
    estate = Estate(spark, data_dir, settings)
    return column_lineage.build_end_to_end_mapping(
        views.get_matched_objects(estate), estate.columns
    )


def column_lineage_processes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build source-to-warehouse column processes, each referencing its parent table process."""
    estate = Estate(spark, data_dir, settings)
    return column_lineage.build_column_processes(
        column_lineage.column_links(views.get_matched_objects(estate), estate.columns)
    )


def mapping_description_text(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a text summary of each matched object's column mappings, file schema and match rate."""
    estate = Estate(spark, data_dir, settings)
    matches = table_lineage.match_tables(
        views.object_schemas(estate), estate.assets, settings
    )
    return column_lineage.describe_mappings(matches, estate.columns)


def lineage_rebuild_preview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview what a lineage rebuild would add, remove or merge, so manual lineage is not silently lost."""
    estate = Estate(spark, data_dir, settings)
    matches = materialize(
        table_lineage.match_tables(
            views.get_objects_with_qualified_names(estate), estate.assets, settings
        )
    )
    return lineage_upkeep.diff_rebuilt_lineage(
        estate.processes,
        table_lineage.build_table_processes(matches, settings.lineage_connection),
        column_lineage.build_column_processes(
            column_lineage.column_links(matches, estate.columns)
        ),
        settings.lineage_connection,
    )


def process_deletion_batches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Plan the deletion of each connection's lineage in batches of 20 processes. Nothing is deleted."""
    estate = Estate(spark, data_dir, settings)
    return lineage_upkeep.assign_deletion_batches(estate.processes)


def recent_process_recovery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find recently created table processes to recover from an unacknowledged write."""
    estate = Estate(spark, data_dir, settings)
    return lineage_upkeep.find_recent_processes(
        estate.processes, settings.lineage_connection, estate.settings.now_ms
    )


def dangling_lineage_references(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find stored lineage references to deleted or unknown assets and columns."""
    estate = Estate(spark, data_dir, settings)
    return lineage_upkeep.find_dangling_references(
        estate.processes, estate.assets, estate.columns
    )
