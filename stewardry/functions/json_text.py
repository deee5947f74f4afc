"""Strict parsing of JSON with an untrusted structure, using Spark's variant type."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stewardry.functions.text import ColumnOrName, empty_to_null, evaluate_once, render
from stewardry.session import session_option


def allow_duplicate_keys(spark: SparkSession) -> AbstractContextManager:
    """Allow duplicate JSON keys in plans built and executed within this context.

    The last value for each key is used. By default, Spark rejects such input.
    """
    return session_option(spark, "spark.sql.variant.allowDuplicateKeys", "true")


def extract_json_object_text(text: ColumnOrName) -> Column:
    """Extract the substring from the first ``{`` to the last ``}``, or null if no ``}`` follows a ``{``."""
    return empty_to_null(F.regexp_extract(text, r"(?s)\A[^{]*+(\{.*\})", 1))


def parse_strict_json(text: ColumnOrName) -> Column:
    """Parse a string into a variant, returning null unless it is exactly one standard JSON value.

    Spark ignores trailing content after the first value, so the input is wrapped in an array to make
    that a syntax error. The input's hash is appended as a sentinel element. Since the input cannot
    contain its own hash, this also catches input that closes the array early.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(render("[{text},{seal}]", text=text, seal=sentinel))

    def unwrap(items: Column) -> Column:
        is_valid = (F.array_size(items) == 2) & (
            F.get(items, 1).try_cast("bigint") == sentinel
        )
        return F.when(is_valid, F.get(items, 0))

    return evaluate_once(wrapped.try_cast("array<variant>"), unwrap)


def get_variant_field(
    value: ColumnOrName, path: str, target_type: str = "variant"
) -> Column:
    """Extract the variant field at ``path``, or null if it is missing or cannot be cast to ``target_type``."""
    return F.try_variant_get(value, path, target_type)


def json_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, or null for any other type, including numbers."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def is_json_true(value: Column) -> Column:
    """Check whether the variant is JSON ``true``, as opposed to ``"true"`` or ``1``."""
    return F.to_json(value).eqNullSafe("true")
