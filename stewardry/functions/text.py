"""String and array helpers shared by all jobs."""

import re
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

LIST_SEPARATOR = ", "


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces, tabs, CR and LF."""
    return F.btrim(text, F.lit(" \t\r\n"))


def remove_substrings(text: ColumnOrName, *substrings: str) -> Column:
    """Remove all occurrences of each substring, in the order given."""
    return reduce(F.replace, map(F.lit, substrings), text)


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def has_text(text: ColumnOrName) -> Column:
    """Check whether the string is neither null nor empty. Whitespace counts as non-empty."""
    return null_to_empty(text) != ""


def first_non_empty(preferred: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Return the first of two strings that is neither null nor empty, defaulting to ``''``."""
    return F.coalesce(empty_to_null(preferred), fallback, F.lit(""))


def last_segment(path: ColumnOrName) -> Column:
    """Return the segment after the last slash, or the whole path if it has no slash."""
    return F.substring_index(path, "/", -1)


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """Check whether the text contains any of the words as a substring."""
    return text.rlike("|".join(map(re.escape, words)))


def render(template: str, **values: ColumnOrName) -> Column:
    """Fill each ``{name}`` placeholder from ``values``, defaulting to the column of that name."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            value = values.get(name, name)
            parts.append(
                (F.col(value) if isinstance(value, str) else value).cast("string")
            )
    return F.concat(*parts)


def join_non_null(items: ColumnOrName, separator: str = LIST_SEPARATOR) -> Column:
    """Join an array's non-null elements into a string. Returns ``''`` for a null or empty array."""
    return F.concat_ws(separator, items)


def split_comma_list(text: ColumnOrName) -> Column:
    """Split a comma-separated string into trimmed, non-empty values. Returns an empty array for null."""
    parts = F.transform(F.split(null_to_empty(text), ","), trimmed)
    return F.array_remove(parts, "")


def item_count(items: ColumnOrName) -> Column:
    """Return the size of an array, or 0 for null."""
    return F.coalesce(F.array_size(items), F.lit(0)).cast("bigint")


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default`` if none match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items()),
        F.lit(default)
    )


def map_lookup(key: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up a key in the mapping, returning null if it is missing."""
    map_col = F.create_map(
        *(F.lit(text) for entry in mapping.items() for text in entry)
    )
    return F.try_element_at(map_col, key)
