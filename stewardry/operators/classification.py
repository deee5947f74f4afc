"""Classify objects and tables for PII using column name rules or LLM responses.

A classification consists of ``has_pii``, the ``pii_types`` and ``sensitive_columns`` arrays, the four levels in
``RATING_COLUMNS`` and a ``confidence``. ``objects`` inputs must include the file's ``header``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions import names, pii_names
from stewardry.functions.attributes import TABLE, is_active
from stewardry.functions.text import (
    split_comma_list,
    first_matching_label,
    join_non_null,
)
from stewardry.operators import answers
from stewardry.operators.file_schema import explode_header_columns
from stewardry.sources.schemas import OBJECT_KEY

RATING_COLUMNS = list(pii_names.Rating._fields)
CLASSIFICATION_COLUMNS = [
    "has_pii",
    "pii_types",
    "sensitive_columns",
    *RATING_COLUMNS,
    "confidence",
]

NO_COLUMNS = "no_columns"

# Confidence score per model response outcome. Objects with any other outcome stay unclassified.
MODEL_CONFIDENCE = {answers.FAILED: 0.0, answers.EMPTY: 0.5, answers.PARSED: 0.9}


def detect_column_pii_types(headers: DataFrame) -> DataFrame:
    """Return one row per file column with the PII types detected from its name."""
    with_pii_bits = explode_header_columns(headers).withColumn(
        "bits", pii_names.detect_type_bits("column_name")
    )
    return with_pii_bits.select(
        *OBJECT_KEY,
        "column_no",
        "column_name",
        pii_names.decode_type_bits(F.col("bits")).alias("pii_types"),
        (F.col("bits") != 0).alias("is_sensitive"),
    )


def classify_by_rules(objects: DataFrame) -> DataFrame:
    """Classify each object by its column names. ``is_classified`` is always true."""
    sensitive_columns = F.filter(
        F.coalesce("header", F.array()), pii_names.is_sensitive
    )
    # No keyword contains the separator, so matching the concatenated names is equivalent to matching each name.
    with_pii_bits = objects.withColumns(
        {
            "sensitive_columns": sensitive_columns,
            "bits": pii_names.detect_type_bits(join_non_null("header")),
        }
    )
    return _with_rule_ratings(with_pii_bits).withColumn("is_classified", F.lit(True))


def classify_tables(assets: DataFrame, columns: DataFrame) -> DataFrame:
    """Classify each active table by its column names. The result omits ``sensitive_columns``."""
    table_pii_bits = (
        columns.filter(is_active())
        .groupBy(F.col("table_qn").alias("qualified_name"))
        .agg(F.bit_or(pii_names.detect_type_bits("column_name")).alias("bits"))
    )
    tables = assets.filter(is_active(TABLE)).join(
        table_pii_bits, "qualified_name", "left"
    )
    return _with_rule_ratings(
        tables.select("asset_id", F.zeroifnull("bits").alias("bits"))
    )


def find_underclassified_tables(assets: DataFrame, columns: DataFrame) -> DataFrame:
    """Return active tables whose stored classification is below the rule-based level or omits detected PII types."""
    classified_assets = assets.filter(F.col("pii_metadata").isNotNull())
    stored_level = F.col("pii_metadata.sensitivity_level")
    comparison = classified_assets.join(
        classify_tables(classified_assets, columns), "asset_id"
    ).select(
        "asset_id",
        "qualified_name",
        stored_level.alias("stored_level"),
        F.col("sensitivity_level").alias("rule_level"),
        F.array_except(
            "pii_types", split_comma_list(F.lower("pii_metadata.pii_types"))
        ).alias("unlisted_types"),
    )
    stored_rank = F.greatest(pii_names.level_rank(F.col("stored_level")), F.lit(1))
    return comparison.filter(
        (pii_names.level_rank(F.col("rule_level")) > stored_rank)
        | (F.size("unlisted_types") > 0)
    )


def classify_by_model(
    objects: DataFrame, responses: DataFrame, store_suffix: str
) -> DataFrame:
    """Add the model response ``outcome`` and the resulting classification to each object.

    ``is_classified`` is false if the object has no columns or the response contains no JSON.
    """
    pii_results = answers.pii_answers(responses).select(
        "subject_qn", "outcome", "pii_types", "sensitive_columns"
    )
    joined = objects.withColumn(
        "subject_qn", names.object_qualified_name(store_suffix)
    ).join(pii_results, "subject_qn", "left")
    has_header = F.col("header").isNotNull()
    with_defaults = joined.drop("subject_qn").withColumns(
        {
            "outcome": F.when(
                has_header, F.coalesce("outcome", F.lit(answers.FAILED))
            ).otherwise(NO_COLUMNS),
            "pii_types": F.coalesce(F.when(has_header, F.col("pii_types")), F.array()),
            "sensitive_columns": F.coalesce(
                F.when(has_header, F.col("sensitive_columns")), F.array()
            ),
        }
    )
    outcome = F.col("outcome")
    has_pii = F.size("pii_types") > 0
    level = first_matching_label({pii_names.MEDIUM: has_pii}, pii_names.LOW)
    return with_defaults.withColumns(
        {
            "is_classified": outcome.isin(*MODEL_CONFIDENCE),
            "has_pii": has_pii,
            "sensitivity_level": level,
            "confidentiality": level,
            "integrity": level,
            "availability": F.lit(pii_names.LOW),
            "confidence": F.coalesce(
                *(
                    F.when(outcome == name, score)
                    for name, score in MODEL_CONFIDENCE.items()
                )
            ),
        }
    )


def compare_classifiers_by_column_name(model_results: DataFrame) -> DataFrame:
    """Measure PII detection agreement between the rules and ``classify_by_model`` per lowercased column name."""
    parsed_header = F.when(F.col("outcome") == answers.PARSED, F.col("header"))
    columns = model_results.select(
        "sensitive_columns", F.explode(parsed_header).alias("name")
    ).select(
        F.lower("name").alias("column_key"),
        pii_names.is_sensitive("name").alias("by_rule"),
        F.array_contains("sensitive_columns", F.col("name")).alias("by_model"),
    )
    rule_flag = F.col("by_rule")
    model_flag = F.col("by_model")
    return columns.groupBy("column_key").agg(
        F.count_if(rule_flag & model_flag).alias("both_count"),
        F.count_if(rule_flag & ~model_flag).alias("rule_only_count"),
        F.count_if(~rule_flag & model_flag).alias("model_only_count"),
        F.count_if(~rule_flag & ~model_flag).alias("neither_count"),
        (F.count_if(rule_flag == model_flag) / F.count("*")).alias("agreement"),
    )


def classification_metadata_strings() -> dict[str, Column]:
    """Return formatting expressions for the classification fields that the catalog stores as strings."""
    has_pii = F.col("has_pii")
    return {
        "has_pii": first_matching_label({"Yes": has_pii}, "No"),
        "pii_types": F.when(has_pii, join_non_null("pii_types")).otherwise("None"),
        "confidence": F.col("confidence").cast("string"),
    }


def _with_rule_ratings(df: DataFrame) -> DataFrame:
    bits = F.col("bits")
    confidence = F.when(bits != 0, pii_names.CONFIDENCE_WITH_PII).otherwise(
        pii_names.CONFIDENCE_WITHOUT_PII
    )
    levels = {field: pii_names.highest_level(bits, field) for field in RATING_COLUMNS}
    ratings = {
        "has_pii": bits != 0,
        "pii_types": pii_names.decode_type_bits(bits),
        **levels,
        "confidence": confidence,
    }
    return df.withColumns(ratings).drop("bits")
