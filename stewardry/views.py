"""Enriched views of the estate's CSV objects, used as the starting point for most queries and jobs."""

from pyspark.sql import DataFrame

from stewardry.operators import (
    catalog,
    classification,
    discovery,
    file_schema,
    table_lineage,
)
from stewardry.session import disable_auto_broadcast
from stewardry.sources.estate import Estate
from stewardry.sources.schemas import OBJECT_KEY
from stewardry.sources.scratch import materialize


def object_headers(estate: Estate) -> DataFrame:
    """Return each CSV object with its ``header``, which is null if the file is missing or unreadable."""
    return file_schema.with_headers(
        discovery.list_csv_objects(estate.listings), estate.lines
    )


def object_schemas(estate: Estate) -> DataFrame:
    """Return each CSV object with its inferred schema, which is null if the file is missing or unreadable."""
    return file_schema.with_schemas(
        discovery.list_csv_objects(estate.listings), estate.lines
    )


def get_readable_schemas(estate: Estate) -> DataFrame:
    """Return each readable CSV object with its inferred schema."""
    return discovery.list_csv_objects(estate.listings).join(
        file_schema.infer_file_schemas(estate.lines), OBJECT_KEY
    )


def get_objects_with_qualified_names(estate: Estate) -> DataFrame:
    """Return each CSV object with its header and its existing or proposed qualified name in the catalog."""
    return catalog.reconcile(
        object_headers(estate), estate.assets, estate.settings.store_suffix
    )


def get_matched_objects(estate: Estate) -> DataFrame:
    """Return each CSV object with its header and its matching source and warehouse tables."""
    return table_lineage.match_tables(
        object_headers(estate), estate.assets, estate.settings
    )


def get_llm_classified_objects(estate: Estate) -> DataFrame:
    """Return each CSV object with its header and LLM classification."""
    return classification.classify_by_model(
        object_headers(estate), estate.responses, estate.settings.store_suffix
    )


def get_pii_objects(estate: Estate) -> DataFrame:
    """Return objects flagged by the PII rules, with their qualified names, materialized to avoid recomputation."""
    with disable_auto_broadcast(estate.spark):
        return materialize(
            classification.classify_by_rules(
                get_objects_with_qualified_names(estate)
            ).drop("header")
        ).filter("has_pii")
