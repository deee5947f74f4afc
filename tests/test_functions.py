"""Test column expressions against Python references on exhaustive and random inputs. All data is synthetic."""

import json
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from stewardry.functions import (
    csv_text,
    json_text,
    pii_names,
    pii_values,
    schema_text,
    tags,
)
from tests.support import collect_dicts


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(column_fn, values, data_type="string"):
        input_df = spark.createDataFrame(
            list(enumerate(values)), f"place int, value {data_type}"
        )
        result_df = input_df.select(
            "place", column_fn(F.col("value")).alias("result")
        ).orderBy("place")
        return [row["result"] for row in collect_dicts(result_df)]

    return evaluate_expression


def reference_split_fields(line):
    """Split a CSV line into fields with a state machine. Return None if it is empty or malformed."""
    fields, value, state = [], "", "start"
    for char in line:
        if state == "quoted":
            state, value = ("closed", value) if char == '"' else (state, value + char)
        elif char == ",":
            fields = [*fields, value]
            value = ""
            state = "start"
        elif char == '"' and state != "plain":
            state, value = "quoted", value + '"' * (state == "closed")
        elif state == "closed":
            return None
        else:
            state, value = "plain", value + char
    return [*fields, value] if line and state != "quoted" else None


def test_csv_split_matches_reference_parser_on_all_short_lines(evaluate):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('é,"\r', repeat=length)
    ]
    actual = evaluate(
        lambda line: F.when(csv_text.is_valid_record(line), csv_text.fields(line)),
        lines,
    )
    assert actual == [reference_split_fields(line) for line in lines]


def test_infers_column_types(evaluate):
    cases = [
        ([], "object"),
        (["1", "+2", "-007"], "int64"),
        (["1", None], "float64"),
        ([None], "float64"),
        (["1" * 19], "float64"),
        (["1.", ".5", "-1E+3"], "float64"),
        (["TRUE", "false"], "bool"),
        (["true", None], "object"),
        *(([cell], "object") for cell in (" 1", "1\n", ".", "1e", "١")),
    ]

    def infer_column_type(cells):
        type_bits = F.aggregate(
            cells,
            F.lit(0),
            lambda acc, cell: acc.bitwiseOR(csv_text.infer_cell_type(cell)),
        )
        return csv_text.type_name(type_bits)

    assert evaluate(
        infer_column_type, [cells for cells, _ in cases], "array<string>"
    ) == [name for _, name in cases]


def test_strict_json_matches_standard_library(spark, evaluate):
    def reject_constant(constant):
        raise ValueError(constant)

    def try_parse_json(text):
        try:
            return [json.loads(text, parse_constant=reject_constant)]
        except ValueError:
            return None

    # Generate malformed JSON by applying one insertion, replacement or deletion to valid documents.
    fragments = [*"{}[],:\"' \t\\0", "NaN", "]", ",0]", '"a":2,', ""]
    documents = [
        '{"a":[1,true,null],"b":{"c":"d\\n"}}',
        '{"a":1,"a":"x"}',
        "{}",
        "null",
    ]
    texts = sorted(
        {
            document[:offset] + fragment + document[offset + delete_count :]
            for document in documents
            for offset in range(len(document) + 1)
            for fragment in fragments
            for delete_count in (0, 1)
        }
    )
    with json_text.allow_duplicate_keys(spark):
        results = evaluate(
            lambda text: F.to_json(json_text.parse_strict_json(text)), texts
        )
    assert [result and try_parse_json(result) for result in results] == [
        try_parse_json(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("pii_type", "full_pattern"),
    [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"),
        ("phone", r"(?:\+\d{1,3}[ -]?)?\(?\d{3}\)?[ -]\d{3}[ -]\d{4}"),
        ("financial", r"\b(?:\d{4}[- ]?){3}\d{4}\b"),
    ],
)
def test_simplified_and_full_patterns_give_same_match_counts(
    evaluate, pii_type, full_pattern
):
    rng = random.Random(1)
    fragments = [
        "555",
        "555-",
        "555 ",
        "0000",
        "00000000",
        "0000-",
        " ",
        "+1",
        "(",
        ")",
        "é",
        "_",
        "a@",
        "b.cd",
        ".",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(4000)]
    expected = [len(re.findall(full_pattern, text, re.ASCII)) for text in texts]
    assert sum(expected) > 20
    assert (
        evaluate(lambda text: pii_values.match_count(text, pii_type), texts) == expected
    )
    assert evaluate(lambda text: pii_values.has_match(text, pii_type), texts) == [
        count > 0 for count in expected
    ]


def test_pii_name_detection_ignores_word_boundaries(evaluate):
    cases = {
        "CONTACTNAME": ["phone", "name"],
        "email_address": ["email", "address"],
        "width": ["id"],
        "cancelled": ["phone"],
        "tél": [],
        "": [],
    }
    assert evaluate(
        lambda name: pii_names.decode_type_bits(pii_names.detect_type_bits(name)), cases
    ) == list(cases.values())


def test_tag_mapping_is_idempotent(evaluate):
    raw_tags = [
        ["indonesia_pp71", "hr_restricted"],
        ["PII", "singapore_pdpa"],
        ["pii", None, "customer_data"],
        [],
    ]
    expected = [
        ["Sensitive", "Sensitive", "PII"],
        ["PII", "PDPA"],
        ["Customer Data"],
        [],
    ]
    assert evaluate(tags.catalog_tags, raw_tags, "array<string>") == expected
    assert evaluate(tags.catalog_tags, expected, "array<string>") == expected


def test_schema_description_round_trip(spark):
    columns = [
        ("id", "int64", ["1", "2", "3"]),
        ("full name", "object", ["a, b"]),
        ("", "float64", []),
    ]
    data_type = (
        "array<struct<column_name string, inferred_type string, samples array<string>>>"
    )
    files_df = spark.createDataFrame(
        [("t.csv", columns)], f"object_key string, columns {data_type}"
    )
    parsed_columns = files_df.select(
        schema_text.parse_schema_description(
            schema_text.format_schema_description(F.col("columns"))
        )
    ).first()[0]
    assert [tuple(entry) for entry in parsed_columns] == [
        column[:2] for column in columns
    ]
