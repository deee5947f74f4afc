"""Merge user edits to descriptions and readmes. Conflicts are resolved by keeping the latest valid edit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions.text import first_matching_label, has_text, trimmed
from stewardry.operators.relational import last_per_key, skew_join
from stewardry.sources.schemas import COLUMN_NAME_KEY

EDIT_ORDER = ["edited_at", "edit_id"]


def get_column_edits(edits: DataFrame) -> DataFrame:
    """Return deduplicated column description edits, with ``asset_qn`` renamed to ``table_qn``. Supports streaming."""
    column_edits = edits.filter(F.col("edit_kind") == "column_description")
    return column_edits.dropDuplicates(["edit_id"]).withColumnRenamed(
        "asset_qn", "table_qn"
    )


def validate_column_edits(column_edits: DataFrame, columns: DataFrame) -> DataFrame:
    """Add ``column_id`` and a rejection ``reason`` (null if valid) to the output of ``get_column_edits``."""
    reason = first_matching_label(
        {
            "unchanged": ~F.col("has_changes").eqNullSafe(True),
            "blank_text": ~has_text(trimmed("new_text")),
            "unknown_column": F.col("column_id").isNull(),
        }
    )
    joined = skew_join(
        column_edits,
        columns.select(*COLUMN_NAME_KEY, "column_id"),
        COLUMN_NAME_KEY,
        "left",
    )
    return joined.withColumn("reason", reason)


def get_latest_valid_column_edits(validated_edits: DataFrame) -> DataFrame:
    """Return each column's latest valid edit from ``validate_column_edits``. ``edit_count`` counts its valid edits."""
    valid_edits = validated_edits.filter(F.col("reason").isNull()).select(
        "column_id",
        F.col("new_text").alias("user_description"),
        "edit_id",
        "edited_at",
        "editor",
    )
    return last_per_key(
        valid_edits, ["column_id"], EDIT_ORDER, F.count("*").alias("edit_count")
    )


def validate_asset_edits(edits: DataFrame, assets: DataFrame) -> DataFrame:
    """Deduplicate description and readme edits, and add ``asset_id`` and a rejection ``reason`` (null if valid)."""
    asset_edits = edits.filter(
        F.col("edit_kind").isin("asset_description", "readme")
    ).distinct()
    asset_lookup = assets.select(F.col("qualified_name").alias("asset_qn"), "asset_id")
    is_unknown = F.col("asset_id").isNull()
    reason = first_matching_label(
        {
            "no_asset_name": is_unknown & ~has_text("asset_qn"),
            "unknown_asset": is_unknown,
            "empty_description": (F.col("edit_kind") == "asset_description")
            & ~has_text("new_text"),
        }
    )
    return skew_join(asset_edits, asset_lookup, ["asset_qn"], "left").withColumn(
        "reason", reason
    )


def apply_asset_edits(validated_edits: DataFrame, assets: DataFrame) -> DataFrame:
    """Apply the latest valid edit of each kind from ``validate_asset_edits`` and return the edited assets' text."""

    def get_latest_edit(kind: str) -> Column:
        return F.max(
            F.when(F.col("edit_kind") == kind, F.struct(*EDIT_ORDER, "new_text"))
        )

    def apply_edit(edit: str, attribute: str) -> Column:
        return (
            F.when(F.col(edit).isNull(), F.col(attribute))
            .otherwise(F.col(f"{edit}.new_text"))
            .alias(attribute)
        )

    latest_edits = (
        validated_edits.filter(F.col("reason").isNull())
        .groupBy("asset_id")
        .agg(
            get_latest_edit("asset_description").alias("description_edit"),
            get_latest_edit("readme").alias("readme_edit"),
        )
    )
    return assets.join(latest_edits, "asset_id").select(
        "asset_id",
        apply_edit("description_edit", "description"),
        apply_edit("description_edit", "user_description"),
        apply_edit("readme_edit", "readme"),
        F.col("description_edit.edit_id").alias("description_edit_id"),
        F.col("readme_edit.edit_id").alias("readme_edit_id"),
    )


def refused(validated_edits: DataFrame) -> DataFrame:
    """Return the edits that failed validation."""
    return validated_edits.filter(F.col("reason").isNotNull())
