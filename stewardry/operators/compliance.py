"""Derive, resolve and audit compliance tags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions import pii_names, tags
from stewardry.functions.attributes import is_active
from stewardry.functions.text import split_comma_list, first_matching_label, map_lookup
from stewardry.operators import answers
from stewardry.operators.classification import CLASSIFICATION_COLUMNS, classify_by_rules
from stewardry.operators.relational import explode_numbered
from stewardry.sources.schemas import OBJECT_KEY


def tags_by_rules() -> Column:
    """Return the regulatory tags for a ``classify_by_rules`` row."""
    return tags.rule_tags(F.col("pii_types"), F.col("sensitive_columns"))


def tags_by_model() -> Column:
    """Return the catalog tags for a ``classify_by_model`` row; null (not empty) unless its outcome is ``PARSED``."""
    model_tags = tags.model_tags(F.col("pii_types"), F.col("sensitive_columns"))
    return F.when(F.col("outcome") == answers.PARSED, model_tags)


def tags_by_keywords() -> Column:
    """Return the regulatory tags matched by keywords in an object's ``header`` and ``object_key``."""
    return tags.keyword_tags(F.col("header"), F.col("object_key"))


def list_rule_tags(rule_results: DataFrame) -> DataFrame:
    """Return one row per object and regulatory tag, with the tag's display name."""
    tagged = explode_numbered(rule_results, tags_by_rules(), "tag_no", "tag_id")
    return tagged.select(
        *OBJECT_KEY,
        "tag_id",
        "tag_no",
        map_lookup("tag_id", tags.DISPLAY_NAMES).alias("tag_name"),
    )


def tag_by_rules(rule_results: DataFrame) -> DataFrame:
    """Add ``raw_tags`` and ``catalog_tags`` to the output of ``classify_by_rules``."""
    return _with_catalog_tags(rule_results.withColumn("raw_tags", tags_by_rules()))


def resolve_tags(model_results: DataFrame, fallback: str) -> DataFrame:
    """Add ``tag_source``, ``raw_tags`` and ``catalog_tags`` to the output of ``classify_by_model``.

    A parsed model classification takes precedence even if it yields no tags. Otherwise, tags come from the
    ``fallback``: ``rules`` or ``keywords``.
    """
    # Save the model's classification in a struct because classify_by_rules overwrites the same columns.
    shared_columns = ["is_classified", *CLASSIFICATION_COLUMNS]
    with_model_tags = model_results.withColumns(
        {"verdict": F.struct(*shared_columns), "model_tags": tags_by_model()}
    )
    fallback_tags = {"rules": tags_by_rules, "keywords": tags_by_keywords}[fallback]()
    resolved = classify_by_rules(with_model_tags).select(
        *(name for name in model_results.columns if name not in shared_columns),
        "verdict.*",
        first_matching_label(
            {"model": F.col("model_tags").isNotNull()}, fallback
        ).alias("tag_source"),
        F.coalesce("model_tags", fallback_tags).alias("raw_tags"),
    )
    return _with_catalog_tags(resolved)


def list_catalog_tags(assets: DataFrame) -> DataFrame:
    """Map raw ``tag_names`` to catalog tags and return one row per asset and tag."""
    tagged = explode_numbered(
        assets, tags.catalog_tags(F.col("tag_names")), "tag_no", "tag_name"
    )
    return tagged.select("asset_id", "tag_no", "tag_name")


def find_missing_tags(assets: DataFrame) -> DataFrame:
    """Return one row per active asset and missing tag required by its stored classification."""
    stored_types = split_comma_list(F.lower("pii_metadata.pii_types"))
    pii_assets = assets.filter(
        is_active() & (F.col("pii_metadata.has_pii") == "Yes")
    ).withColumns(
        {
            "pii_types": F.array_intersect(
                stored_types, F.lit(list(pii_names.PII_TYPES))
            ),
            "sensitive_columns": split_comma_list("pii_metadata.sensitive_columns"),
        }
    )
    existing_tags = tags.catalog_tags(F.coalesce("tag_names", F.array()))
    missing_tags = F.array_except(tags.catalog_tags(F.col("raw_tags")), existing_tags)
    with_required_tags = pii_assets.withColumn("raw_tags", tags_by_rules())
    return with_required_tags.select(
        "asset_id", F.explode(missing_tags).alias("missing_tag"), "qualified_name"
    )


def _with_catalog_tags(df: DataFrame) -> DataFrame:
    return df.withColumn("catalog_tags", tags.catalog_tags(F.col("raw_tags")))
