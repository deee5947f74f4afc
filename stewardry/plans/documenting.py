"""Idempotent jobs that write descriptions and readmes to the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import views
from stewardry.functions import names
from stewardry.functions.text import first_matching_label, map_lookup
from stewardry.operators import answers, descriptions, edits, prompts, table_lineage
from stewardry.operators.descriptions import MISSING, MODEL
from stewardry.operators.relational import get_changed_rows, union_all, update_rows
from stewardry.settings import DEFAULTS, Settings
from stewardry.sources.estate import Estate
from stewardry.sources.schemas import OBJECT_KEY
from stewardry.sources.scratch import materialize

_ITEM_KEY = ["item_kind", "item_id"]


def documentation_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply user edits, then backfill missing descriptions and readmes from stored LLM responses.

    Updates each catalog table once. Writes invalid edits to ``rejected_edits``, and counts by item kind and
    origin to ``documentation_summary``. Returns every item's final text and its origin.
    """
    estate = Estate(spark, data_dir, settings)
    user_edits = estate.read("description_edits")
    assets = estate.assets
    columns = estate.columns
    asset_edits = materialize(edits.validate_asset_edits(user_edits, assets))
    column_edits = materialize(
        edits.validate_column_edits(edits.get_column_edits(user_edits), columns)
    )
    edited_assets = materialize(edits.apply_asset_edits(asset_edits, assets))
    latest_column_edits = materialize(edits.get_latest_valid_column_edits(column_edits))
    assets = update_rows(
        assets,
        edited_assets.drop("description_edit_id", "readme_edit_id"),
        ["asset_id"],
    )
    columns = update_rows(
        columns,
        latest_column_edits.select("column_id", "user_description"),
        ["column_id"],
    )

    edit_ids = union_all(
        edited_assets.select(F.lit("asset"), "asset_id", "description_edit_id").toDF(
            *_ITEM_KEY, "edit_id"
        ),
        edited_assets.select(F.lit("glossary"), "asset_id", "readme_edit_id").toDF(
            *_ITEM_KEY, "edit_id"
        ),
        latest_column_edits.select(F.lit("column"), "column_id", "edit_id").toDF(
            *_ITEM_KEY, "edit_id"
        ),
    )
    origin_rules = {
        MISSING: F.col("final_text") == "",
        MODEL: F.col("filled"),
        "edit": F.col("edit_id").isNotNull(),
    }
    items = descriptions.fill_missing_documentation(
        assets, columns, estate.responses
    ).join(edit_ids, _ITEM_KEY, "left")
    items = materialize(
        items.select(
            *_ITEM_KEY,
            first_matching_label(origin_rules, "catalog").alias("origin"),
            "final_text"
        )
    )

    def backfill_from_llm(
        table: DataFrame, kind: str, id_column: str, *target_columns: str
    ) -> DataFrame:
        llm_items = items.filter(
            (F.col("item_kind") == kind) & (F.col("origin") == MODEL)
        )
        text_columns = (F.col("final_text").alias(name) for name in target_columns)
        return update_rows(
            table,
            llm_items.select(F.col("item_id").alias(id_column), *text_columns),
            [id_column],
        )

    def filter_updated_rows(table: DataFrame, id_column: str, *kinds: str) -> DataFrame:
        updates = union_all(edit_ids, items.filter(F.col("origin") == MODEL)).filter(
            F.col("item_kind").isin(*kinds)
        )
        return table.join(
            updates.select(F.col("item_id").alias(id_column)), id_column, "left_semi"
        )

    assets = backfill_from_llm(
        assets, "asset", "asset_id", "description", "user_description"
    )
    assets = backfill_from_llm(assets, "glossary", "asset_id", "readme")
    columns = backfill_from_llm(columns, "column", "column_id", "user_description")
    estate.amend(
        "catalog_assets", filter_updated_rows(assets, "asset_id", "asset", "glossary")
    )
    estate.amend("catalog_columns", filter_updated_rows(columns, "column_id", "column"))
    validated_edits = union_all(
        asset_edits, column_edits.withColumnRenamed("table_qn", "asset_qn")
    )
    estate.store("rejected_edits", edits.refused(validated_edits))
    estate.store(
        "documentation_summary",
        items.groupBy("item_kind", "origin").agg(F.count("*").alias("texts")),
    )
    return items


def file_column_descriptions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Describe each CSV object's columns from the LLM response, falling back to the mapped table column.

    Writes ``file_column_descriptions``, and ``file_column_prompts`` with a prompt for each file that the
    LLM has not described yet. Later runs pick up any new responses.
    """
    estate = Estate(spark, data_dir, settings)
    suffix = settings.store_suffix
    matches = materialize(views.get_matched_objects(estate))
    described = descriptions.describe_file_columns(
        matches, estate.columns, estate.responses, suffix
    )
    described = estate.store("file_column_descriptions", described)
    pending_objects = matches.join(
        described.filter(F.col("origin") == MODEL), OBJECT_KEY, "left_anti"
    )
    prompt_columns = (
        F.lit(answers.COLUMNS_TASK).alias("task_name"),
        names.object_qualified_name(suffix).alias("subject_qn"),
        "prompt",
    )
    estate.store(
        "file_column_prompts",
        prompts.file_column_prompts(pending_objects).select(*prompt_columns),
    )
    return described


def column_description_save(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge pending user edits of column descriptions into the catalog.

    Updates ``catalog_columns``, and writes the counts of updated columns and of rejected or superseded
    edits to ``column_edit_summary``. Returns every column after the merge.
    """
    estate = Estate(spark, data_dir, settings)
    column_edits = edits.get_column_edits(estate.read("description_edits"))
    latest_edits = materialize(
        edits.get_latest_valid_column_edits(
            edits.validate_column_edits(column_edits, estate.columns)
        )
    )
    merged_columns = _store_user_descriptions(estate, latest_edits)
    edit_count = column_edits.agg(F.count("*")).scalar()
    summary = latest_edits.agg(
        F.count("*").alias("updated_columns"),
        F.count_distinct("edit_id").alias("edits_applied"),
    )
    estate.store(
        "column_edit_summary",
        summary.withColumn("edits_not_applied", edit_count - F.col("edits_applied")),
    )
    return merged_columns.join(
        latest_edits.select("column_id", "edit_id"), "column_id", "left"
    ).select(
        "column_id",
        "description",
        "user_description",
        F.col("edit_id").isNotNull().alias("updated"),
        "edit_id",
    )


def asset_documentation_save(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge user edits of asset descriptions and readmes into the catalog.

    Updates ``catalog_assets``, and writes rejected edits with their reasons to ``rejected_asset_edits``.
    Returns the descriptions and readmes of the edited assets.
    """
    estate = Estate(spark, data_dir, settings)
    validated_edits = materialize(
        edits.validate_asset_edits(estate.read("description_edits"), estate.assets)
    )
    edited_assets = materialize(edits.apply_asset_edits(validated_edits, estate.assets))
    updates = edited_assets.select(
        "asset_id", "description", "user_description", "readme"
    )
    estate.amend(
        "catalog_assets", get_changed_rows(estate.assets, updates, ["asset_id"])
    )
    estate.store("rejected_asset_edits", edits.refused(validated_edits))
    return edited_assets


def missing_description_fill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill only the missing column descriptions from LLM responses, and report which are still missing.

    Updates ``catalog_columns``. Error messages and blank responses are never saved.
    """
    estate = Estate(spark, data_dir, settings)
    outcomes = materialize(
        descriptions.fill_missing_descriptions(estate.columns, estate.responses)
    )
    _store_user_descriptions(
        estate, outcomes.filter(F.col("outcome") == descriptions.FILLED)
    )
    return outcomes


def column_description_repair(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite column descriptions from the curated data dictionary, or from the LLM for tables without one.

    Updates ``catalog_columns``, and exports the updated columns as a JSON report.
    """
    estate = Estate(spark, data_dir, settings)
    pairs = table_lineage.build_table_pairs(estate.assets, settings)
    dictionary = estate.read("column_dictionary")
    repaired = materialize(
        descriptions.repair_column_descriptions(
            pairs, estate.columns, dictionary, estate.responses
        )
    )
    _store_user_descriptions(estate, repaired)

    connections = {
        "source": settings.source_connection,
        "warehouse": settings.warehouse_connection,
    }
    report = repaired.select(
        map_lookup("side", connections).alias("connection"),
        F.col("table_name").alias("table"),
        F.col("column_name").alias("name"),
        F.col("user_description").alias("description"),
        names.column_qualified_name().alias("qualified_name"),
    )
    report.write.json(estate.stamped_folder("reports", "updated_descriptions").path)
    return repaired.drop("side", "table_name")


def _store_user_descriptions(estate: Estate, user_descriptions: DataFrame) -> DataFrame:
    updates = user_descriptions.select("column_id", "user_description")
    estate.amend(
        "catalog_columns", get_changed_rows(estate.columns, updates, ["column_id"])
    )
    return estate.columns
