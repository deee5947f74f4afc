"""Jobs that classify assets for PII and write the results to the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import views
from stewardry.operators import (
    catalog,
    classification,
    compliance,
    descriptions,
    discovery,
    file_schema,
    propagation,
    write_back,
)
from stewardry.operators.classification import CLASSIFICATION_COLUMNS, RATING_COLUMNS
from stewardry.operators.relational import stringify_arrays
from stewardry.session import disable_auto_broadcast
from stewardry.settings import DEFAULTS, Settings
from stewardry.sources.estate import Estate
from stewardry.sources.schemas import OBJECT_KEY

DESCRIPTION_COLUMNS = ("description", "user_description")

_IDENTITY_COLUMNS = [*OBJECT_KEY, "qualified_name"]


def table_classification_metadata(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify all database tables by their column names, and persist the results for the PII inventory.

    Updates ``catalog_assets``. Returns the metadata in its stored form, with all values as strings.
    """
    estate = Estate(spark, data_dir, settings)
    classified = estate.store(
        "table_classifications",
        classification.classify_tables(estate.assets, estate.columns),
    )
    estate.amend(
        "catalog_assets",
        write_back.reclassify_assets(estate.assets, classified, estate.settings.now),
    )
    metadata = classified.withColumns(classification.classification_metadata_strings())
    return metadata.select(
        "asset_id", "has_pii", "pii_types", *RATING_COLUMNS, "confidence"
    )


def model_classification(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each CSV object from its latest LLM response, even if that response failed or is empty.

    Objects with no columns, or no JSON in their response, are written to ``unclassified_objects`` instead.
    """
    estate = Estate(spark, data_dir, settings)
    llm_results = estate.store(
        "model_classifications", views.get_llm_classified_objects(estate).drop("header")
    )
    estate.store(
        "unclassified_objects",
        llm_results.filter(~F.col("is_classified")).select(*OBJECT_KEY, "outcome"),
    )
    return stringify_arrays(
        llm_results.filter("is_classified").select(
            *OBJECT_KEY, "outcome", *CLASSIFICATION_COLUMNS
        )
    )


def classification_propagation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Propagate each sensitive object's classification to its direct neighbors in the stored lineage.

    Updates ``catalog_assets``, and writes neighbors that are not active assets to ``propagation_failures``.
    Their origins are written to ``propagation_failure_origins``, joinable on ``process_id`` and ``direction``.
    """
    estate = Estate(spark, data_dir, settings)
    _, inherited = propagate(estate, views.get_pii_objects(estate))
    return stringify_arrays(inherited.drop("has_pii", "confidence"))


def insight_write_back(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write LLM descriptions, a classification summary and compliance tags to the cataloged objects.

    Missing assets are created. Descriptions are overwritten and tags are never removed, so the update
    to ``catalog_assets`` is idempotent.
    """
    estate = Estate(spark, data_dir, settings)
    records = file_schema.with_headers(
        discovery.build_object_records(estate.listings, settings.store_suffix),
        estate.lines,
    )
    insights = model_insights(
        estate, catalog.reconcile(records, estate.assets, settings.store_suffix)
    )
    new_assets = catalog.build_missing_assets(estate.assets, insights, estate.settings)
    estate.amend("catalog_assets", new_assets, "sync", are_new=True)
    estate.amend(
        "catalog_assets",
        write_back.enrich_assets(estate.assets, insights, DESCRIPTION_COLUMNS),
    )
    metadata = insights.select(
        *_IDENTITY_COLUMNS,
        "description",
        "used_fallback",
        "user_description",
        "catalog_tags"
    )
    return stringify_arrays(metadata)


def rule_insights(estate: Estate, objects: DataFrame) -> DataFrame:
    """Classify and tag reconciled objects using rules. ``objects`` must include headers."""
    classified = classification.classify_by_rules(objects)
    return estate.store(
        "object_insights", compliance.tag_by_rules(classified).drop("header")
    )


def model_insights(estate: Estate, objects: DataFrame) -> DataFrame:
    """Describe, classify and tag reconciled objects using LLM responses. ``objects`` must include headers."""
    suffix = estate.settings.store_suffix
    classified = classification.classify_by_model(objects, estate.responses, suffix)
    described = descriptions.describe_objects(classified, estate.responses, suffix)
    tagged = compliance.resolve_tags(described, estate.settings.fallback_tags)
    return estate.store("object_insights", tagged.drop("header"))


def propagate(estate: Estate, classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Propagate classifications to lineage neighbors. Returns per-object counts and inherited classifications."""
    neighbors = propagation.PiiNeighbors(classified, estate.processes, estate.assets)
    with disable_auto_broadcast(estate.spark):
        failures, origins = neighbors.failures()
        estate.store("propagation_failures", failures)
        estate.store("propagation_failure_origins", origins)
        inherited = estate.store(
            "inherited_classifications",
            neighbors.inherited(estate.settings.winning_origin),
        )
        updated_assets = write_back.reclassify_assets(
            estate.assets, inherited, estate.settings.now
        )
        estate.amend("catalog_assets", updated_assets, "propagate")
    return neighbors.counts(), inherited
