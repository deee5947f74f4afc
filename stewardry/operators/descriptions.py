"""Build descriptions and readmes from LLM responses or a curated data dictionary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions import names
from stewardry.functions.attributes import (
    OBJECT,
    TABLE,
    column_sort_key,
    effective_description,
    has_description,
    is_active,
    is_type,
)
from stewardry.functions.text import (
    first_matching_label,
    first_non_empty,
    has_text,
    item_count,
    join_non_null,
    empty_to_null,
    null_to_empty,
    render,
    trimmed,
)
from stewardry.operators import answers
from stewardry.operators.browsing import list_glossary
from stewardry.operators.classification import classification_metadata_strings
from stewardry.operators.column_lineage import map_file_columns
from stewardry.operators.file_scan import COLUMN_KEY
from stewardry.operators.file_schema import explode_header_columns
from stewardry.operators.relational import last_per_key, skew_join, union_all
from stewardry.operators.table_lineage import SIDES, explode_by_side
from stewardry.sources.schemas import COLUMN_NAME_KEY

FILLED = "filled"
MODEL, MISSING = "model", "missing"

# Placeholder template used when readme generation fails.
_FALLBACK_README = """\
# {asset_name}

## Overview
This is a business glossary {item_type} that requires documentation.

{current}

## Status
README generation failed. Please manually update this content.

**Error:** {error}
"""

# Template appended to the description of a classified object.
_CLASSIFICATION_BLOCK = """

PII Classification:
- Has PII: {has_pii}
- PII Types: {pii_types}
- Sensitivity Level: {sensitivity_level}
{columns_line}
CIA Rating:
- Confidentiality: {confidentiality}
- Integrity: {integrity}
- Availability: {availability}
"""


def fill_missing_descriptions(columns: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per undocumented column with its generated description, or the reason there is none."""
    table_answers = answers.description_answers(responses).withColumn(
        "failed", F.col("texts").isNull()
    )
    joined = skew_join(
        columns.filter(~has_description()), table_answers, ["table_qn"], "left"
    )
    suggestions = joined.withColumn("text", F.try_element_at("texts", "column_name"))
    has_suggestion = has_text(trimmed("text"))
    return suggestions.select(
        "column_id",
        *COLUMN_NAME_KEY,
        first_matching_label(
            {"failed": F.col("failed"), FILLED: has_suggestion}, "unanswered"
        ).alias("outcome"),
        F.when(has_suggestion, F.col("text")).alias("user_description"),
    )


def repair_column_descriptions(
    pairs: DataFrame, columns: DataFrame, dictionary: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the available dictionary or model descriptions for columns of the tables from ``build_table_pairs``.

    A warehouse table with any dictionary entry is treated as curated and never uses model descriptions.
    """
    curated_tables = dictionary.select(
        "table_name", F.lit(True).alias("is_curated")
    ).distinct()
    origin = first_matching_label(
        {"dictionary": F.col("is_curated") & (F.col("side") == "warehouse")}, "model"
    )
    tables_by_side = explode_by_side(
        pairs.join(curated_tables, "table_name", "left")
    ).withColumn("origin", origin)
    # Deduplicate tables that share a qualified name so each column gets a single description.
    tables = last_per_key(
        tables_by_side.drop("source_qn", "warehouse_qn"),
        ["table_qn"],
        ["side", "table_name"],
    )
    suggestions = answers.suggested_descriptions(
        answers.description_answers(responses)
    ).dropna()
    # Dictionary entries are keyed by table name, model responses by qualified name.
    descriptions = union_all(
        dictionary.withColumnRenamed("table_name", "subject").withColumn(
            "origin", F.lit("dictionary")
        ),
        suggestions.withColumnRenamed("table_qn", "subject").withColumn(
            "origin", F.lit("model")
        ),
    )
    join_key = F.when(F.col("origin") == "dictionary", F.col("table_name")).otherwise(
        F.col("table_qn")
    )
    current_columns = columns.select(
        "column_id",
        *COLUMN_NAME_KEY,
        F.col("user_description").alias("old_user_description"),
    )
    target_columns = skew_join(current_columns, tables, ["table_qn"]).withColumn(
        "subject", join_key
    )
    return target_columns.join(
        descriptions, ["origin", "subject", "column_name"]
    ).select(
        "side",
        "table_name",
        "column_id",
        *COLUMN_NAME_KEY,
        "origin",
        "old_user_description",
        F.col("description").alias("user_description"),
    )


def draft_asset_descriptions(assets: DataFrame, responses: DataFrame) -> DataFrame:
    """Return a ``draft`` description for every active table and object."""
    active_assets = assets.filter(is_active(TABLE, OBJECT)).select(
        "asset_id",
        "asset_name",
        "qualified_name",
        first_matching_label({"table": is_type(TABLE)}, "s3").alias("asset_type"),
        effective_description().alias("current_description"),
    )
    fallback = render("This appears to be a {asset_type} asset named {asset_name}.")
    drafts = _with_draft(
        active_assets, F.col("qualified_name"), responses, answers.ASSET_TASK, fallback
    )
    return drafts.drop("asset_name", "qualified_name")


def draft_readmes(glossary: DataFrame, responses: DataFrame) -> DataFrame:
    """Return a ``draft`` readme for every row from ``browsing.list_glossary``."""
    fallback = render(
        _FALLBACK_README,
        current=null_to_empty(
            render("**Current Description:** {text}", text=empty_to_null("description"))
        ),
        error=F.coalesce("error_message", F.lit("no response")),
    )
    drafts = _with_draft(
        glossary, F.col("qualified_name"), responses, answers.README_TASK, fallback
    )
    return drafts.select("asset_id", "item_type", "draft", "used_fallback")


def describe_objects(
    model_results: DataFrame, responses: DataFrame, store_suffix: str
) -> DataFrame:
    """Add ``description``, ``user_description`` and ``used_fallback`` to the output of ``classify_by_model``.

    For classified objects, a classification summary is appended to ``user_description``.
    """
    fallback = render(
        "Data file containing {count} columns of business data.",
        count=item_count("header"),
    )
    drafts = _with_draft(
        model_results,
        names.object_qualified_name(store_suffix),
        responses,
        answers.ASSET_TASK,
        fallback,
    )
    columns_line = render(
        "- Sensitive Columns: {names}\n", names=join_non_null("sensitive_columns")
    )
    pii_summary = render(
        _CLASSIFICATION_BLOCK,
        columns_line=null_to_empty(F.when(F.col("has_pii"), columns_line)),
        **classification_metadata_strings(),
    )
    user_description = F.concat(
        "draft", null_to_empty(F.when(F.col("is_classified"), pii_summary))
    )
    return drafts.withColumns(
        {"description": F.col("draft"), "user_description": user_description}
    ).drop("draft")


def describe_file_columns(
    matches: DataFrame, columns: DataFrame, responses: DataFrame, store_suffix: str
) -> DataFrame:
    """Return each file column's ``description`` and its ``origin``.

    The model's description takes precedence, then the mapped source column's, then the warehouse column's.
    ``matches`` are rows from ``table_lineage.match_tables`` that include the file's ``header``.
    """
    catalog_descriptions = columns.select(
        "column_id",
        effective_description().alias("text"),
        column_sort_key().alias("position"),
    )
    mapped_columns = map_file_columns(matches, columns).join(
        catalog_descriptions, "column_id"
    )
    description_aggs = (
        F.max_by("text", F.when(F.col("side") == side, F.col("position"))).alias(side)
        for side in SIDES
    )
    suggestions = answers.suggested_descriptions(answers.description_answers(responses))
    candidates = (
        explode_header_columns(matches)
        .withColumn("table_qn", names.object_qualified_name(store_suffix))
        .join(
            suggestions.withColumnRenamed("description", MODEL), COLUMN_NAME_KEY, "left"
        )
        .join(
            mapped_columns.groupBy(*COLUMN_KEY).agg(*description_aggs),
            COLUMN_KEY,
            "left",
        )
    )
    has_text_by_origin = {
        origin: has_text(trimmed(origin)) for origin in (MODEL, *SIDES)
    }
    description = F.coalesce(
        *(
            F.when(condition, F.col(origin))
            for origin, condition in has_text_by_origin.items()
        )
    ).alias("description")
    return candidates.select(
        *COLUMN_KEY,
        "column_name",
        first_matching_label(has_text_by_origin, MISSING).alias("origin"),
        description,
    )


def fill_missing_documentation(
    assets: DataFrame, columns: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return ``final_text`` for every table, object, glossary item and column, and whether the model ``filled`` it.

    Existing documentation is preserved. Fallback text, error messages and empty responses are ignored.
    """

    def select_final_text(
        df: DataFrame,
        item_kind: str,
        id_column: str,
        existing_text: Column,
        draft: Column,
    ) -> DataFrame:
        return df.select(
            F.lit(item_kind).alias("item_kind"),
            F.col(id_column).alias("item_id"),
            (~has_text(existing_text) & has_text(draft)).alias("filled"),
            first_non_empty(existing_text, draft).alias("final_text"),
        )

    model_draft = F.when(~F.col("used_fallback"), F.col("draft"))
    glossary = list_glossary(assets)
    readmes = glossary.join(draft_readmes(glossary, responses), "asset_id")
    column_drafts = fill_missing_descriptions(columns, responses).select(
        "column_id", F.col("user_description").alias("draft")
    )
    return union_all(
        select_final_text(
            draft_asset_descriptions(assets, responses),
            "asset",
            "asset_id",
            F.col("current_description"),
            model_draft,
        ),
        select_final_text(
            readmes, "glossary", "asset_id", F.col("readme"), model_draft
        ),
        select_final_text(
            columns.join(column_drafts, "column_id", "left"),
            "column",
            "column_id",
            effective_description(),
            F.col("draft"),
        ),
    )


def _with_draft(
    df: DataFrame, subject_qn: Column, responses: DataFrame, task: str, fallback: Column
) -> DataFrame:
    latest = answers.latest_answers(responses, task)
    return df.join(latest, subject_qn == F.col("subject_qn"), "left").select(
        *df.columns,
        F.coalesce(trimmed("response_text"), fallback).alias("draft"),
        F.col("response_text").isNull().alias("used_fallback"),
    )
