"""Queries for browsing, searching and auditing the catalog."""

from pyspark.sql import DataFrame, SparkSession

from stewardry.operators import browsing, catalog, discovery, search
from stewardry.settings import DEFAULTS, Settings
from stewardry.sources.estate import Estate


def source_table_listing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List active source and warehouse tables with their effective description and documentation flags."""
    estate = Estate(spark, data_dir, settings)
    return browsing.list_tables(
        estate.assets, [settings.source_connection, settings.warehouse_connection]
    )


def table_column_listing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each table's columns with their effective description, ranked by name and by position."""
    estate = Estate(spark, data_dir, settings)
    return browsing.list_columns(estate.columns)


def glossary_listing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List business glossary categories and terms, flagging uncategorized terms."""
    estate = Estate(spark, data_dir, settings)
    return browsing.list_glossary(estate.assets)


def documentation_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the assets and columns with descriptions, owners and readmes per connection."""
    estate = Estate(spark, data_dir, settings)
    return browsing.coverage_by_connection(estate.assets, estate.columns)


def asset_detail_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up asset details for each request, distinguishing invalid requests from unknown assets."""
    estate = Estate(spark, data_dir, settings)
    return search.lookup_asset_details(estate.read("lookup_requests"), estate.assets)


def asset_name_search(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a case-insensitive substring search on object names for each search request."""
    estate = Estate(spark, data_dir, settings)
    return search.search_objects_by_name(estate.read("lookup_requests"), estate.assets)


def tiered_asset_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up each CSV object's catalog entry and documentation status using progressively looser name matching."""
    estate = Estate(spark, data_dir, settings)
    return search.match_assets_by_tier(
        discovery.list_csv_objects(estate.listings), estate.assets
    )


def orphaned_object_assets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find active object assets that are missing from all scan listings or superseded by a newer catalog entry."""
    estate = Estate(spark, data_dir, settings)
    return catalog.find_orphaned_assets(estate.assets, estate.listings)
