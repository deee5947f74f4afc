"""Idempotent write-back of classifications, tags and descriptions to catalog assets."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions.text import join_non_null
from stewardry.operators.classification import (
    CLASSIFICATION_COLUMNS,
    RATING_COLUMNS,
    classification_metadata_strings,
)
from stewardry.operators.relational import changed, get_changed_rows


def reclassify_assets(
    assets: DataFrame, classifications: DataFrame, now: datetime
) -> DataFrame:
    """Apply classifications by ``asset_id`` to the fields the inventory reads, and return the changed assets.

    Each asset's existing list of sensitive columns is preserved.
    """
    metadata_columns = classification_metadata_strings()
    changes = classifications.withColumns(metadata_columns).select(
        "asset_id", *metadata_columns, *RATING_COLUMNS
    )
    return get_changed_rows(
        assets,
        changes,
        ["asset_id"],
        _classification_assignments(F.col("pii_metadata.sensitive_columns"), now),
    )


def enrich_assets(
    assets: DataFrame,
    insights: DataFrame,
    text_columns: Sequence[str] = (),
    classified_at: datetime | None = None,
) -> DataFrame:
    """Apply insights about reconciled objects to their assets, and return the changed assets.

    New ``catalog_tags`` are appended to the asset's tags, and ``text_columns`` overwrite the asset's values.
    If ``classified_at`` is given, the classification is also stored wherever ``is_classified`` is true.
    """
    existing_tags = F.coalesce("tag_names", F.array())
    new_tags = F.array_except(changed("catalog_tags"), existing_tags)
    assignments = {name: changed(name) for name in text_columns}
    assignments["tag_names"] = F.when(
        F.size(new_tags) > 0, F.concat(existing_tags, new_tags)
    ).otherwise(F.col("tag_names"))
    value_columns = ["catalog_tags", *text_columns]
    if classified_at:
        insights = insights.withColumns(classification_metadata_strings())
        value_columns += ["is_classified", *CLASSIFICATION_COLUMNS]
        for name, value in _classification_assignments(
            join_non_null(changed("sensitive_columns")), classified_at
        ).items():
            assignments[name] = F.when(changed("is_classified"), value).otherwise(
                F.col(name)
            )
    key_columns = ["qualified_name", "bucket_name", "asset_name"]
    changes = insights.withColumnRenamed("object_key", "asset_name").select(
        *key_columns, *value_columns
    )
    return get_changed_rows(assets, changes, key_columns, assignments)


def _classification_assignments(
    sensitive_columns: Column, now: datetime
) -> dict[str, Column]:
    assignments = {
        "pii_metadata": F.struct(
            *map(changed, ["has_pii", "pii_types", "sensitivity_level"]),
            sensitive_columns.alias("sensitive_columns")
        ),
        "cia_rating": F.struct(
            *map(changed, ["confidentiality", "integrity", "availability"])
        ),
        "classification_confidence": changed("confidence"),
    }
    is_unchanged = F.struct(*assignments) == F.struct(
        *(value.alias(name) for name, value in assignments.items())
    )
    return assignments | {
        "classified_at": F.when(is_unchanged, F.col("classified_at")).otherwise(
            F.lit(now)
        )
    }
