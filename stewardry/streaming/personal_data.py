"""Streaming PII detection based on LLM responses and file content."""

from pyspark.sql import DataFrame, SparkSession

from stewardry.operators import answers, value_scan
from stewardry.operators.relational import stringify_arrays
from stewardry.settings import DEFAULTS, Settings
from stewardry.sources.estate import Estate
from stewardry.sources.schemas import OBJECT_KEY
from stewardry.sources.stored import KeyedTable
from stewardry.streaming.runner import for_each_batch, upsert_aggregate

_CLASSIFICATIONS_SCHEMA = """
    subject_qn string, responded_at timestamp, response_id bigint, outcome string, has_pii boolean,
    pii_types array<string>"""


def stream_model_classification(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update ``subject_classifications`` from incoming LLM responses, including retries.

    A newer failure replaces an older success. Malformed responses are recorded like any other outcome.
    """
    estate = Estate(spark, data_dir, settings)
    table_name = "subject_classifications"
    table = KeyedTable(
        estate.table_folder(table_name),
        _CLASSIFICATIONS_SCHEMA,
        ["subject_qn"],
        answers.RESPONSE_ORDER,
    )

    def upsert_classifications(responses: DataFrame, label: str) -> None:
        table.upsert(
            answers.parse_pii_answers(responses).drop("verdicts", "sensitive_columns"),
            label,
        )

    for_each_batch(
        estate, table_name, estate.stream("model_responses"), upsert_classifications
    )
    return stringify_arrays(table.read().drop("responded_at"))


def stream_value_scan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain per-file counts of lines with email addresses, phone and card numbers in ``file_value_counts``."""
    estate = Estate(spark, data_dir, settings)
    counts = value_scan.scan_raw_lines(estate.stream("file_lines"))
    return upsert_aggregate(
        estate, "file_value_counts", counts, OBJECT_KEY, "line_count"
    )
