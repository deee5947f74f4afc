"""Jobs that use a hosted language model to generate descriptions and detect PII across the data estate.

A request is only sent if ``model_responses`` has no usable response for it, or if its prompt has changed
since the last response. New responses are appended to that log, which all other jobs read. Jobs use the
``model`` function if given, falling back to ``settings.model_url``. If neither is set, no calls are made
and the pending prompts are written to ``pending_model_requests`` for external batch inference.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import views
from stewardry.functions import names
from stewardry.functions.text import first_matching_label, has_text, trimmed
from stewardry.operators import answers, browsing, file_schema, prompts
from stewardry.operators.numbering import max_appended_id, surrogate_id
from stewardry.operators.relational import last_per_key, union_all
from stewardry.settings import DEFAULTS, Settings
from stewardry.sources import language_model
from stewardry.sources.estate import Estate
from stewardry.sources.language_model import Model
from stewardry.sources.schemas import OBJECT_KEY
from stewardry.sources.scratch import materialize

PENDING = "pending"

_REQUEST_KEY = ["task_name", "subject_qn"]


def hosted_model_descriptions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    model: Model | None = None
) -> DataFrame:
    """Generate descriptions for all objects, tables, views, dashboards and their columns, plus glossary readmes.

    Table columns are only included if they lack a description. Returns one row per task and subject, with
    the generated ``text`` and a ``status``: ``answered``, ``failed`` (unusable response) or ``pending``.
    """
    estate = Estate(spark, data_dir, settings)
    objects = materialize(views.object_schemas(estate))
    asset_qn = F.col("qualified_name")
    object_qn = names.object_qualified_name(settings.store_suffix)
    requests = union_all(
        _build_requests(
            prompts.build_file_prompts(objects), answers.ASSET_TASK, object_qn
        ),
        _build_requests(
            prompts.file_column_prompts(objects), answers.COLUMNS_TASK, object_qn
        ),
        _build_requests(
            prompts.build_asset_prompts(estate.assets), answers.ASSET_TASK, asset_qn
        ),
        _build_requests(
            prompts.build_column_prompts(estate.columns),
            answers.COLUMNS_TASK,
            F.col("table_qn"),
        ),
        _build_requests(
            prompts.build_readme_prompts(browsing.list_glossary(estate.assets)),
            answers.README_TASK,
            asset_qn,
        ),
    )
    requests = materialize(requests)
    _submit_or_queue_requests(
        estate,
        requests.join(_get_description_responses(estate), _REQUEST_KEY, "left"),
        model,
    )
    is_pending = F.col("response_id").isNull() | _is_outdated()
    status = first_matching_label(
        {PENDING: is_pending, "answered": F.col("is_usable")}, answers.FAILED
    )
    return requests.join(
        _get_description_responses(estate), _REQUEST_KEY, "left"
    ).select(
        *_REQUEST_KEY,
        status.alias("status"),
        trimmed("response_text").alias("text"),
        "error_message",
    )


def hosted_model_pii_verdicts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    model: Model | None = None
) -> DataFrame:
    """Use the model to detect PII in the columns of every readable CSV object, from their names and sample values.

    Returns one row per file column, with the ``outcome`` of the response for that object. ``pii_type`` and
    ``has_pii`` are null for columns missing from the response.
    """
    estate = Estate(spark, data_dir, settings)
    schemas = materialize(views.get_readable_schemas(estate))
    object_qn = names.object_qualified_name(settings.store_suffix)
    requests = _build_requests(
        prompts.build_pii_prompts(schemas), answers.PII_TASK, object_qn
    )
    # Externally generated responses have no prompt hash, so treat them as stale if they omit a column.
    is_complete = F.col("prompt_hash").isNotNull() | (
        F.size(F.array_except("header", "verdicts.column_name")) == 0
    )
    requests_with_responses = (
        requests.join(
            schemas.select(object_qn.alias("subject_qn"), "header"), "subject_qn"
        )
        .join(_get_latest_responses(estate), _REQUEST_KEY, "left")
        .join(
            answers.pii_answers(estate.responses).select(
                "subject_qn", "outcome", "verdicts"
            ),
            "subject_qn",
            "left",
        )
    )
    _submit_or_queue_requests(
        estate,
        requests_with_responses.withColumn(
            "is_usable", (F.col("outcome") == answers.PARSED) & is_complete
        ),
        model,
    )

    schemas_with_verdicts = schemas.join(
        answers.pii_answers(estate.responses), object_qn == F.col("subject_qn"), "left"
    )
    column_verdicts = F.filter(
        "verdicts", lambda verdict: verdict["column_name"] == F.col("column_name")
    )
    columns = file_schema.explode_header_columns(schemas_with_verdicts).withColumn(
        "verdict", F.try_element_at(column_verdicts, F.lit(-1))
    )
    return columns.select(
        *OBJECT_KEY,
        "column_no",
        "column_name",
        F.coalesce("outcome", F.lit(PENDING)).alias("outcome"),
        "verdict.pii_type",
        F.col("verdict.counts_as_pii").alias("has_pii"),
    )


def _build_requests(
    prompts_df: DataFrame, task_name: str, subject_qn: Column
) -> DataFrame:
    return prompts_df.select(
        F.lit(task_name).alias("task_name"), subject_qn.alias("subject_qn"), "prompt"
    )


def _get_latest_responses(estate: Estate) -> DataFrame:
    return last_per_key(estate.responses, _REQUEST_KEY, answers.RESPONSE_ORDER)


def _get_description_responses(estate: Estate) -> DataFrame:
    """Return the latest responses. ``is_usable`` requires non-blank text, or a JSON object for column descriptions."""
    parsed = answers.description_answers(estate.responses).withColumnRenamed(
        "table_qn", "subject_qn"
    )
    is_columns_task = F.col("task_name") == answers.COLUMNS_TASK
    is_usable = F.when(is_columns_task, F.col("texts").isNotNull()).otherwise(
        has_text(trimmed("response_text"))
    )
    return (
        _get_latest_responses(estate)
        .join(parsed, "subject_qn", "left")
        .withColumn("is_usable", is_usable)
    )


def _is_outdated() -> Column:
    return (F.col("prompt_hash") != F.xxhash64("prompt")).eqNullSafe(True)


def _submit_or_queue_requests(
    estate: Estate, requests_with_responses: DataFrame, model: Model | None
) -> None:
    """Submit requests whose latest response is missing, unusable or stale, or queue them if no model is configured."""
    settings = estate.settings
    pending_requests = requests_with_responses.filter(
        ~F.col("is_usable").eqNullSafe(True) | _is_outdated()
    )
    if model is None and settings.model_url:
        model = language_model.create_chat_model(
            settings.model_url, settings.model_name
        )
    if model is None:
        estate.store(
            "pending_model_requests", pending_requests.select(*_REQUEST_KEY, "prompt")
        )
        return
    pending_requests = materialize(
        last_per_key(pending_requests, _REQUEST_KEY, ["prompt"])
    )
    responses = estate.store(
        "received_model_answers", language_model.query_model(pending_requests, model)
    )
    response_metadata = pending_requests.select(
        *_REQUEST_KEY,
        F.xxhash64("prompt").alias("prompt_hash"),
        # The new response must sort after the one it replaces, regardless of the run timestamp.
        F.greatest(F.lit(settings.now), "responded_at").alias("responded_at"),
    )
    response_id = max_appended_id(estate.responses, "response_id") + surrogate_id(
        _REQUEST_KEY
    )
    estate.append(
        "model_responses",
        responses.join(response_metadata, _REQUEST_KEY).withColumn(
            "response_id", response_id
        ),
    )
