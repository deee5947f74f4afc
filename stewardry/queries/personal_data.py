"""Queries that detect PII from column names, values, LLM responses and lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import views
from stewardry.operators import (
    answers,
    classification,
    file_schema,
    inventory,
    propagation,
    value_scan,
)
from stewardry.operators.relational import stringify_arrays, union_all
from stewardry.settings import DEFAULTS, Settings
from stewardry.sources.estate import Estate
from stewardry.sources.schemas import OBJECT_KEY

# Maps each free-text table to its (record ID column, text column).
FREE_TEXT_COLUMNS = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "html"),
    "conversations": ("conv_id", "text"),
}


def column_pii_types(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect each file column's PII types from its name."""
    estate = Estate(spark, data_dir, settings)
    return stringify_arrays(
        classification.detect_column_pii_types(
            file_schema.parse_file_headers(estate.lines)
        )
    )


def rule_classification(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive each CSV object's PII types, sensitivity and ratings from column name rules."""
    estate = Estate(spark, data_dir, settings)
    classified = classification.classify_by_rules(views.object_headers(estate))
    return stringify_arrays(
        classified.select(*OBJECT_KEY, *classification.CLASSIFICATION_COLUMNS)
    )


def understated_classifications(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find tables whose manual classification understates the one inferred from their column names."""
    estate = Estate(spark, data_dir, settings)
    return stringify_arrays(
        classification.find_underclassified_tables(estate.assets, estate.columns)
    )


def model_column_verdicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each column's classification from the latest free-text LLM responses."""
    estate = Estate(spark, data_dir, settings)
    return answers.column_verdicts(estate.responses)


def rule_model_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure agreement between the name rules and the LLM per column name to identify unreliable rules."""
    estate = Estate(spark, data_dir, settings)
    return classification.compare_classifiers_by_column_name(
        views.get_llm_classified_objects(estate)
    )


def column_value_scan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Scan file columns for emails, phone and card numbers, flagging those that reach an 80% match on one type."""
    estate = Estate(spark, data_dir, settings)
    return stringify_arrays(value_scan.scan_columns(estate.lines).drop("row_count"))


def sampled_value_scan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each file column's email, phone and card number match rates from a random sample of 200 rows."""
    estate = Estate(spark, data_dir, settings)
    return value_scan.scan_sample(estate.lines)


def hidden_pii_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find file columns whose values match a PII type not indicated by the column name."""
    estate = Estate(spark, data_dir, settings)
    return stringify_arrays(value_scan.find_hidden_pii(estate.lines))


def free_text_pii_scan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the email addresses, phone and card numbers in each document, page and conversation."""
    estate = Estate(spark, data_dir, settings)
    text_dfs = [
        estate.read(table)
        .select(F.lit(table), *columns)
        .toDF("source_table", "record_id", "text")
        for table, columns in FREE_TEXT_COLUMNS.items()
    ]
    return value_scan.scan_free_text(union_all(*text_dfs))


def propagation_counters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the lineage neighbors that can and cannot inherit each sensitive object's classification."""
    estate = Estate(spark, data_dir, settings)
    return propagation.PiiNeighbors(
        views.get_pii_objects(estate), estate.processes, estate.assets
    ).counts()


def transitive_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Propagate stored sensitivity levels to all downstream assets and flag underclassified ones."""
    estate = Estate(spark, data_dir, settings)
    return propagation.compute_effective_sensitivity(estate.assets, estate.processes)


def column_pii_propagation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find renamed and derived columns that inherit PII through column lineage."""
    estate = Estate(spark, data_dir, settings)
    return stringify_arrays(
        propagation.find_inherited_pii_types(estate.columns, estate.processes)
    )


def inventory_dashboard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the PII inventory into chart series by source, type and sensitivity band."""
    estate = Estate(spark, data_dir, settings)
    return inventory.chart_series(inventory.count_assets(estate.assets))
