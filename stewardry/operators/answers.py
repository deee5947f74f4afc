"""Parse LLM responses, which may be late, duplicated, truncated or not valid JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions import json_text
from stewardry.functions.text import first_matching_label, trimmed, remove_substrings
from stewardry.operators.relational import (
    explode_numbered,
    last_per_key,
    skew_join,
    union_all,
)
from stewardry.sources.scratch import materialize

# LLM task names.
PII_TASK = "pii"
ASSET_TASK = "asset_description"
COLUMNS_TASK = "column_descriptions"
README_TASK = "glossary_readme"

# Possible outcomes of parsing a PII response.
NO_JSON = "no_json"
FAILED = "failed"
EMPTY = "empty"
PARSED = "parsed"

NOT_PII = "not_pii"
GENERATION_ERROR = "Error during AI generation"
RESPONSE_ORDER = ["responded_at", "response_id"]


def latest_answers(responses: DataFrame, task: str) -> DataFrame:
    """Return the latest response per ``subject_qn`` for a task, even if it failed and an earlier one succeeded."""
    task_responses = responses.filter(F.col("task_name") == task).drop("task_name")
    return last_per_key(task_responses, ["subject_qn"], RESPONSE_ORDER)


def pii_answers(responses: DataFrame) -> DataFrame:
    """Parse and materialize the latest PII response per subject, with its ``outcome`` and ``verdicts`` array.

    ``has_pii``, ``pii_types`` and ``sensitive_columns`` summarize the verdicts flagged ``counts_as_pii``.
    """
    with json_text.allow_duplicate_keys(responses.sparkSession):
        return materialize(parse_pii_answers(responses))


def parse_pii_answers(responses: DataFrame) -> DataFrame:
    """Build the lazy plan for ``pii_answers``. Call and execute it within ``json_text.allow_duplicate_keys``."""
    latest = latest_answers(responses, PII_TASK).withColumn(
        "body", json_text.extract_json_object_text("response_text")
    )
    parsed = latest.withColumn("document", json_text.parse_strict_json("body"))
    outcome = first_matching_label(
        {
            NO_JSON: F.col("response_text").isNotNull() & F.col("body").isNull(),
            FAILED: F.col("document").isNull(),
            EMPTY: json_text.get_variant_field(
                "document", "$.classifications[0]"
            ).isNull(),
        },
        PARSED,
    )
    entries = json_text.get_variant_field(
        "document", "$.classifications[0].columns", "array<variant>"
    )
    with_verdicts = parsed.select(
        "subject_qn",
        *RESPONSE_ORDER,
        outcome.alias("outcome"),
        F.coalesce(F.transform(entries, _parse_verdict), F.array()).alias("verdicts"),
    )
    pii_verdicts = F.filter("verdicts", lambda verdict: verdict["counts_as_pii"])
    return with_verdicts.withColumn("counting", pii_verdicts).select(
        *with_verdicts.columns,
        (F.size("counting") > 0).alias("has_pii"),
        F.array_distinct("counting.pii_type").alias("pii_types"),
        F.col("counting.column_name").alias("sensitive_columns"),
    )


def column_verdicts(responses: DataFrame) -> DataFrame:
    """Return one row per column verdict in each subject's latest PII response."""
    verdicts = explode_numbered(
        pii_answers(responses), "verdicts", "entry_no", "verdict"
    )
    return verdicts.select("subject_qn", "entry_no", "verdict.*")


def description_answers(responses: DataFrame) -> DataFrame:
    """Parse the latest column description response per ``table_qn`` into a ``texts`` map, null if not a JSON object."""
    without_code_fences = remove_substrings("response_text", "```json", "```")
    latest = latest_answers(responses, COLUMNS_TASK).withColumn(
        "body", trimmed(without_code_fences)
    )
    json_fields = json_text.get_variant_field(
        json_text.parse_strict_json("body"), "$", "map<string, variant>"
    )
    descriptions = F.transform_values(
        json_fields, lambda _, value: json_text.json_string(value)
    )
    with json_text.allow_duplicate_keys(responses.sparkSession):
        return materialize(
            latest.select(
                F.col("subject_qn").alias("table_qn"), descriptions.alias("texts")
            )
        )


def suggested_descriptions(answers: DataFrame) -> DataFrame:
    """Explode ``description_answers`` output into one ``description`` row per table and ``column_name``."""
    entries = answers.select(
        "table_qn", F.explode_outer("texts").alias("column_name", "description")
    )
    return entries.filter(F.col("column_name").isNotNull())


def descriptions_or_errors(answers: DataFrame, columns: DataFrame) -> DataFrame:
    """Return ``suggested_descriptions`` plus an error row for each column of a table with an unparseable response."""
    failed_answers = answers.filter(F.col("texts").isNull())
    errors = skew_join(columns, failed_answers, ["table_qn"], "left_semi").select(
        "table_qn",
        "column_name",
        F.lit(GENERATION_ERROR).alias("description"),
        F.lit(True).alias("failed"),
    )
    return union_all(
        suggested_descriptions(answers).withColumn("failed", F.lit(False)), errors
    )


def _parse_verdict(entry: Column) -> Column:
    column_name = json_text.json_string(
        json_text.get_variant_field(entry, "$.column_name")
    )
    pii_type = json_text.json_string(
        json_text.get_variant_field(entry, "$.pi_classification_type")
    )
    is_pii = (
        json_text.is_json_true(json_text.get_variant_field(entry, "$.has_pii"))
        & column_name.isNotNull()
        & (pii_type != NOT_PII)
    )
    return F.struct(
        column_name.alias("column_name"),
        pii_type.alias("pii_type"),
        is_pii.eqNullSafe(True).alias("counts_as_pii"),
    )
