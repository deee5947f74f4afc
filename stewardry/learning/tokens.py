"""Tokenize column names for use as model features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stewardry.functions.text import ColumnOrName


def words(name: ColumnOrName) -> Column:
    """Split a name in snake_case, camelCase or any other style into lowercase words and numbers."""
    spaced_name = F.regexp_replace(name, r"(\p{Ll})(\p{Lu})", "$1 $2")
    return F.regexp_extract_all(F.lower(spaced_name), F.lit(r"[\p{L}\p{M}]+|\d+"), 0)


def make_token(feature_name: str, *values: ColumnOrName) -> Column:
    """Build a token prefixed with its feature name to avoid collisions between features."""
    return F.concat_ws(":", F.lit(feature_name), *values)
