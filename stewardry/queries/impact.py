"""Queries for impact analysis over the stored lineage."""

from pyspark.sql import DataFrame, SparkSession

from stewardry import views
from stewardry.operators import catalog, impact, table_lineage
from stewardry.settings import DEFAULTS, Settings
from stewardry.sources.estate import Estate


def lineage_neighborhood(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find assets within ``lineage_depth`` hops upstream and downstream of each cataloged object."""
    estate = Estate(spark, data_dir, settings)
    return impact.find_neighborhoods(
        estate.assets, estate.processes, settings.lineage_depth
    )


def downstream_impact_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the assets and dashboards that depend on each table, directly or transitively."""
    estate = Estate(spark, data_dir, settings)
    return impact.count_dependants(estate.assets, estate.processes)


def dashboard_source_trace(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trace each dashboard upstream to its source database tables."""
    estate = Estate(spark, data_dir, settings)
    return impact.find_dashboard_sources(
        estate.assets, estate.processes, settings.source_connection
    )


def dropped_column_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find active columns that depend on a dropped column, directly or transitively."""
    estate = Estate(spark, data_dir, settings)
    return impact.find_dropped_column_dependants(estate.columns, estate.processes)


def schema_drift_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the target warehouse column and downstream impact of each file column removal or type change."""
    estate = Estate(spark, data_dir, settings)
    drift = catalog.detect_schema_drift(
        views.get_readable_schemas(estate), estate.assets
    )
    matched_drift = table_lineage.match_tables(drift, estate.assets, settings)
    return impact.find_drift_dependants(matched_drift, estate.columns, estate.processes)


def lineage_components(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the lineage graph into connected components that can be audited or migrated independently."""
    estate = Estate(spark, data_dir, settings)
    return impact.find_components(estate.processes)


def lineage_cycles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find assets in lineage cycles, grouped by strongly connected component."""
    estate = Estate(spark, data_dir, settings)
    return impact.find_cycles(estate.processes)
