"""Queries that derive compliance tags from rules, keywords and the LLM, and find missing catalog tags."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import views
from stewardry.functions.text import item_count, join_non_null
from stewardry.operators import answers, classification, compliance
from stewardry.operators.relational import stringify_arrays
from stewardry.settings import DEFAULTS, Settings
from stewardry.sources.estate import Estate
from stewardry.sources.schemas import OBJECT_KEY


def rule_compliance_tags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive each object's regulatory tags and their display names from its rule-based classification."""
    estate = Estate(spark, data_dir, settings)
    return compliance.list_rule_tags(
        classification.classify_by_rules(views.object_headers(estate))
    )


def model_compliance_tags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive catalog tags for each object with a successfully parsed LLM classification."""
    estate = Estate(spark, data_dir, settings)
    classified = views.get_llm_classified_objects(estate)
    return _format_tag_lists(
        classified.filter(F.col("outcome") == answers.PARSED),
        compliance.tags_by_model(),
    )


def keyword_compliance_tags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive tags from keywords in each object's column names and key, for use when no classification exists."""
    estate = Estate(spark, data_dir, settings)
    return _format_tag_lists(
        views.object_headers(estate), compliance.tags_by_keywords()
    )


def compliance_tag_assignment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each object's final tags from its LLM classification, or the ``fallback_tags`` source if it has none."""
    estate = Estate(spark, data_dir, settings)
    resolved = compliance.resolve_tags(
        views.get_llm_classified_objects(estate), settings.fallback_tags
    )
    return stringify_arrays(
        resolved.select(*OBJECT_KEY, "tag_source", "raw_tags", "catalog_tags")
    )


def tag_normalization(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalize each asset's raw tags to canonical catalog tags."""
    estate = Estate(spark, data_dir, settings)
    return compliance.list_catalog_tags(estate.assets)


def compliance_tag_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find PII-flagged assets that are missing a tag required by their classification."""
    estate = Estate(spark, data_dir, settings)
    return compliance.find_missing_tags(estate.assets)


def _format_tag_lists(objects: DataFrame, tags: Column) -> DataFrame:
    tagged = objects.withColumn("tags", tags)
    return tagged.select(
        *OBJECT_KEY,
        join_non_null("tags").alias("tag_list"),
        item_count("tags").alias("tag_count")
    )
