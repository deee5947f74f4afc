"""Catalog listings and documentation coverage for data stewards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardry.functions import attributes
from stewardry.functions.attributes import OBJECT, TABLE, VIEW, is_active
from stewardry.functions.text import (
    contains_any,
    first_matching_label,
    first_non_empty,
    has_text,
    last_segment,
    empty_to_null,
    null_to_empty,
)
from stewardry.operators.numbering import with_row_numbers
from stewardry.operators.relational import percentage


def list_tables(assets: DataFrame, connections: Sequence[str]) -> DataFrame:
    """List the active tables in the given connections with their documentation status."""
    return assets.filter(
        is_active(TABLE) & F.col("connection_name").isin(*connections)
    ).select(
        "asset_id",
        "connection_name",
        "asset_name",
        "qualified_name",
        attributes.effective_description().alias("description"),
        attributes.has_description().alias("has_description"),
        attributes.has_owners().alias("has_owners"),
        has_text("readme").alias("has_readme"),
    )


def list_columns(columns: DataFrame) -> DataFrame:
    """List every column with its effective description, ranked within its table by name and by position."""
    column_details = columns.select(
        "column_id",
        "table_qn",
        "column_name",
        "ordinal",
        null_to_empty("data_type").alias("data_type"),
        attributes.effective_description().alias("description"),
    )
    sort_keys = {
        "name_rank": F.struct("column_name", "column_id"),
        "order_rank": attributes.column_sort_key(),
    }
    return with_row_numbers(column_details, "table_qn", sort_keys).select(
        "column_id",
        "table_qn",
        last_segment("table_qn").alias("table_name"),
        "column_name",
        "data_type",
        "description",
        has_text("description").alias("has_description"),
        *(F.col(rank_column).cast("int") for rank_column in sort_keys),
    )


def list_glossary(assets: DataFrame) -> DataFrame:
    """List the active business glossary categories and terms. A glossary itself is treated as a term."""
    type_name = F.lower("type_name")
    is_term = ~type_name.contains("category")
    return assets.filter(
        is_active() & contains_any(type_name, ["glossary", "term"])
    ).select(
        "asset_id",
        first_matching_label({"term": is_term}, "category").alias("item_type"),
        "asset_name",
        "qualified_name",
        first_non_empty("description", "user_description").alias("description"),
        null_to_empty("readme").alias("readme"),
        F.when(is_term, empty_to_null("category_qn")).alias("category_qn"),
        (is_term & ~has_text("category_qn")).alias("uncategorized"),
    )


def coverage_by_connection(assets: DataFrame, columns: DataFrame) -> DataFrame:
    """Compute coverage per connection: descriptions, owners and readmes for data assets, descriptions for columns."""
    connection = null_to_empty("connection_name").alias("connection_name")
    asset_counts = (
        assets.filter(is_active(TABLE, VIEW, OBJECT))
        .groupBy(connection, F.col("qualified_name").alias("table_qn"))
        .agg(
            F.count("*").alias("asset_count"),
            F.count_if(attributes.has_description()).alias("described_assets"),
            F.count_if(attributes.has_owners()).alias("owned_assets"),
            F.count_if(has_text("readme")).alias("readme_assets"),
        )
    )
    column_counts = (
        columns.filter(is_active())
        .groupBy("table_qn")
        .agg(
            F.count("*").alias("column_count"),
            F.count_if(attributes.has_description()).alias("described_columns"),
        )
    )
    counts = asset_counts.join(column_counts, "table_qn", "left").drop("table_qn")
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in counts.columns
        if name != "connection_name"
    ]
    coverage = percentage(F.col("described_columns"), F.col("column_count"))
    return (
        counts.groupBy("connection_name")
        .agg(*totals)
        .withColumn("column_coverage", coverage)
    )
