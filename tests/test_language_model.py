"""Test prompt generation and the jobs that call a language model. Models, responses and the API token are fake."""

import io
import json
import urllib.request
from dataclasses import replace

import pytest

from stewardry import Estate
from stewardry.plans.asking import hosted_model_descriptions, hosted_model_pii_verdicts
from stewardry.plans.classifying import model_classification
from stewardry.plans.documenting import file_column_descriptions
from stewardry.queries import documentation
from stewardry.sources import language_model
from tests.odd_estate import build_pii_response
from tests.support import (
    SOURCE,
    timestamp_at_day,
    path_of,
    collect_dicts,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    ("query", "parts"),
    [
        (
            documentation.file_description_prompts,
            [
                "Asset Name: {object_key}",
                "File Type: CSV",
                "Columns: {column_count}",
                "{column_details}",
                "use cases",
            ],
        ),
        (
            documentation.pii_request_payloads,
            ["not_pii", '{{"classifications"', "{payload}"],
        ),
        (
            documentation.column_description_prompts,
            ["{table_name}", "{column_list}", "under 15 words", "JSON"],
        ),
        (
            documentation.glossary_readme_prompts,
            ["markdown", "{prompt_context}", "Governance"],
        ),
    ],
)
def test_prompts_contain_expected_parts_in_order(spark, odd_dir, query, parts):
    for row in collect_dicts(query(spark, odd_dir)):
        offset = 0
        for part in parts:
            offset = row["prompt"].find(part.format(**row), offset)
            assert offset >= 0, part


def test_chat_model_sends_authenticated_request(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(b'{"choices": [{"message": {"content": "answer"}}]}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv(language_model.API_KEY_ENV_VAR, "made-up-token")
    assert (
        language_model.create_chat_model("https://model.invalid/chat", "small")(
            "question"
        )
        == "answer"
    )
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up-token"
    assert json.loads(sent_requests[0].data)["messages"] == [
        {"role": "user", "content": "question"}
    ]


def test_model_calls_are_retried_and_persistent_failure_affects_only_its_row(spark):
    seen_prompts = set()

    def flaky_model(prompt):
        if prompt == "never" or prompt not in seen_prompts:
            seen_prompts.add(prompt)
            raise TimeoutError("slow")
        return prompt.upper()

    rows = [("task", "a", "later"), ("task", "b", "never")]
    requests_df = spark.createDataFrame(
        rows, "task_name string, subject_qn string, prompt string"
    )
    responses_df = language_model.query_model(requests_df, flaky_model, pause_s=0)
    assert collect_sorted_tuples(responses_df) == [
        ("task", "a", "LATER", None),
        ("task", "b", None, "TimeoutError: slow"),
    ]


def test_only_pending_and_failed_requests_are_sent_to_model(spark, small, settings):
    small.file("known.csv", "a")
    small.file("failed.csv", "a")
    small.response("asset_description", path_of("known.csv"), "Stored.")
    small.response("asset_description", path_of("failed.csv"), None)
    small.table("T", SOURCE, "a")
    small.response("column_descriptions", f"{SOURCE}/T", "I cannot say.")
    for asset_type in ("GlossaryTerm", "View", "Dashboard"):
        small.asset(asset_type, asset_type)
    data_dir = small.write()

    statuses_without_model = collect_sorted_tuples(
        hosted_model_descriptions(spark, data_dir, settings), "status"
    )
    assert statuses_without_model == [
        ("answered",),
        *[("failed",)] * 2,
        *[("pending",)] * 6,
    ]
    assert (
        Estate(spark, data_dir, settings).stored("pending_model_requests").count() == 8
    )

    expected = [("answered", "Stored."), *[("answered", '{"a": "Fresh."}')] * 8]
    responses_df = hosted_model_descriptions(
        spark, data_dir, settings, model=lambda prompt: ' {"a": "Fresh."} '
    )
    assert collect_sorted_tuples(responses_df, "status", "text") == expected
    rerun_df = hosted_model_descriptions(
        spark,
        data_dir,
        replace(settings, now=timestamp_at_day(300)),
        model=lambda prompt: "Again.",
    )
    assert collect_sorted_tuples(rerun_df, "status", "text") == expected
    assert (
        collect_sorted_tuples(
            file_column_descriptions(spark, data_dir, settings), "description"
        )
        == [("Fresh.",)] * 2
    )


def test_classification_uses_latest_model_response(spark, small, settings):
    small.file("t.csv", "who,amount", "x,1")
    data_dir = small.write()
    response = build_pii_response(("who", "name", True))
    predictions_df = hosted_model_pii_verdicts(
        spark, data_dir, settings, model=lambda prompt: response
    )
    assert collect_sorted_tuples(
        predictions_df, "column_name", "outcome", "pii_type", "has_pii"
    ) == [
        ("amount", "parsed", None, None),
        ("who", "parsed", "name", True),
    ]
    assert collect_sorted_tuples(
        model_classification(spark, data_dir, settings), "pii_types"
    ) == [("name",)]

    small.response(
        "pii",
        path_of("t.csv"),
        build_pii_response(("amount", "financial", True)),
        responded_at=timestamp_at_day(400),
    )
    assert collect_sorted_tuples(
        model_classification(spark, small.write(), settings), "pii_types"
    ) == [("financial",)]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys", None) is None


def test_invalid_responses_and_changed_files_trigger_one_new_request(
    spark, small, settings
):
    response = build_pii_response(("who", "name", True))
    for key, text in {
        "good.csv": response,
        "refused.csv": "No.",
        "cut.csv": response[:-3],
        "wider.csv": response,
    }.items():
        small.file(key, "who,more" if key == "wider.csv" else "who")
        small.response("pii", path_of(key), text, responded_at=timestamp_at_day(500))

    def run_and_get_request_history():
        data_dir = small.write()
        predictions_df = hosted_model_pii_verdicts(
            spark, data_dir, settings, model=lambda prompt: response
        )
        assert set(collect_sorted_tuples(predictions_df, "outcome")) == {("parsed",)}
        job_responses_df = Estate(spark, data_dir, settings).responses.dropna(
            subset="prompt_hash"
        )
        return [
            subject.rpartition("/")[2]
            for (subject,) in collect_sorted_tuples(job_responses_df, "subject_qn")
        ]

    assert (
        run_and_get_request_history()
        == run_and_get_request_history()
        == ["cut.csv", "refused.csv", "wider.csv"]
    )
    small.file("cut.csv", "a first row", first_line=2)
    assert run_and_get_request_history() == [
        "cut.csv",
        "cut.csv",
        "refused.csv",
        "wider.csv",
    ]
