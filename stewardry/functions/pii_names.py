"""PII detection from column names, and the resulting security ratings.

Sets of PII types are encoded as integer bitmasks, so they can be merged with ``bit_or`` in any aggregation.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from stewardry.functions.text import (
    ColumnOrName,
    contains_any,
    first_matching_label,
    matching_labels,
    evaluate_once,
)

LEVELS = ("Low", "Medium", "High", "Restricted")
LOW, MEDIUM, HIGH, RESTRICTED = LEVELS


class Rating(NamedTuple):
    """The sensitivity, confidentiality, integrity and availability levels assigned to an asset."""

    sensitivity_level: str
    confidentiality: str
    integrity: str
    availability: str


# Substrings of a lowercased column name that indicate each PII type, in reporting order.
NAME_KEYWORDS = {
    "email": ("mail",),
    "phone": ("phone", "tel", "mobile", "cell", "contact"),
    "name": ("name", "first", "last", "full"),
    "address": ("address", "street", "city", "zip", "postal", "location"),
    "id": ("id", "ssn", "social", "passport", "license"),
    "financial": ("account", "card", "credit", "bank", "routing", "payment"),
    "health": ("health", "medical", "insurance", "diagnosis", "treatment"),
    "biometric": ("biometric", "fingerprint", "facial", "retina", "dna"),
}

# Required levels for each PII type.
RATINGS = {
    "email": Rating(MEDIUM, MEDIUM, MEDIUM, LOW),
    "phone": Rating(MEDIUM, MEDIUM, MEDIUM, LOW),
    "name": Rating(MEDIUM, MEDIUM, MEDIUM, LOW),
    "address": Rating(MEDIUM, MEDIUM, MEDIUM, LOW),
    "id": Rating(HIGH, HIGH, HIGH, MEDIUM),
    "financial": Rating(HIGH, HIGH, HIGH, MEDIUM),
    "health": Rating(RESTRICTED, RESTRICTED, HIGH, HIGH),
    "biometric": Rating(RESTRICTED, RESTRICTED, HIGH, MEDIUM),
}

# Confidence scores for name-based classification, with and without detected PII.
CONFIDENCE_WITH_PII = 0.85
CONFIDENCE_WITHOUT_PII = 0.7

PII_TYPES = tuple(NAME_KEYWORDS)
TYPE_BITS = {pii_type: 1 << position for position, pii_type in enumerate(PII_TYPES)}


def detect_type_bits(name: ColumnOrName) -> Column:
    """Return the bitmask of PII types found in a name. Word boundaries are ignored, so ``width`` matches ``id``."""

    def build_bitmask(lowercase_name: Column) -> Column:
        return sum(
            F.when(
                reduce(or_, map(lowercase_name.contains, keywords)), TYPE_BITS[pii_type]
            ).otherwise(0)
            for pii_type, keywords in NAME_KEYWORDS.items()
        )

    return evaluate_once(F.lower(name), build_bitmask)


def is_sensitive(name: ColumnOrName) -> Column:
    """Check whether a name contains any PII keyword."""
    return contains_any(
        F.lower(name),
        (word for keywords in NAME_KEYWORDS.values() for word in keywords),
    )


def decode_type_bits(bitmask: Column) -> Column:
    """Decode a bitmask into an array of PII type names in reporting order."""
    return matching_labels(
        {pii_type: bitmask.bitwiseAND(bit) != 0 for pii_type, bit in TYPE_BITS.items()}
    )


def highest_level(bitmask: Column, rating_field: str) -> Column:
    """Return the highest level of the given ``Rating`` field across the PII types in the bitmask."""

    def requires_level(level: str) -> Column:
        pii_types = [
            pii_type
            for pii_type, rating in RATINGS.items()
            if getattr(rating, rating_field) == level
        ]
        return (
            bitmask.bitwiseAND(sum(TYPE_BITS[pii_type] for pii_type in pii_types)) != 0
        )

    return first_matching_label(
        {level: requires_level(level) for level in (RESTRICTED, HIGH, MEDIUM)}, LOW
    )


def level_rank(level: Column) -> Column:
    """Return a level's rank, starting at 1 for ``Low``, or 0 for an unknown level."""
    return F.array_position(F.lit(list(LEVELS)), level).cast("int")


def level_name(rank: Column) -> Column:
    """Return the level name for a rank. Inverse of ``level_rank``."""
    return F.element_at(F.lit(list(LEVELS)), rank)
