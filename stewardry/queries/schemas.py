"""Queries that compare the schemas of source tables, files and warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import views
from stewardry.operators import schema_comparison, schema_similarity, table_lineage
from stewardry.operators.fuzzy_match import FuzzyMatch
from stewardry.settings import DEFAULTS, Settings
from stewardry.sources.estate import Estate


def schema_column_diff(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Diff source and warehouse tables with the same name, listing columns present in both or only one."""
    estate = Estate(spark, data_dir, settings)
    return schema_comparison.diff_columns(
        table_lineage.build_table_pairs(estate.assets, settings), estate.columns
    )


def fuzzy_column_mapping(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map file columns to warehouse columns by exact or fuzzy name match, keeping unmatched columns on both sides."""
    estate = Estate(spark, data_dir, settings)
    return FuzzyMatch(views.get_matched_objects(estate), estate.columns).pairs()


def mapping_match_statistics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute file-to-warehouse column match statistics per file. The percentage counts only exact matches."""
    estate = Estate(spark, data_dir, settings)
    return FuzzyMatch(views.get_matched_objects(estate), estate.columns).statistics()


def similar_schema_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest a warehouse table with a similar set of column names for each readable file with no name match."""
    estate = Estate(spark, data_dir, settings)
    unmatched = views.get_matched_objects(estate).filter(
        F.col("warehouse_qn").isNull() & F.col("header").isNotNull()
    )
    return schema_similarity.suggest_tables(
        unmatched, estate.assets, estate.columns, settings.warehouse_connection
    )
