"""PII detection from values: email addresses, phone numbers and card numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only the presence and number of matches matter, so each pattern omits prefixes that would only extend
# a match: all but one character before the '@', and a phone number's country code and opening parenthesis.
# This keeps matching linear on long strings. Lookarounds replace \b, which Java extends beyond ASCII.
VALUE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "phone": r"\d{3}\)?[ -]\d{3}[ -]\d{4}",
    "financial": r"\d(?<!\w\d)\d{3}(?:[- ]?\d{4}){3}(?!\w)",
}
VALUE_TYPES = tuple(VALUE_PATTERNS)

# Minimum percentage of matching values required to flag a column with a PII type.
FLAG_PERCENTAGE = 80

_MIN_NUMBER_LENGTHS = {"phone": 12, "financial": 16}


def has_match(text: Column, pii_type: str) -> Column:
    """Check whether the text contains a match for the PII type. Returns null for null input."""
    return _might_match(text, pii_type) & text.rlike(VALUE_PATTERNS[pii_type])


def match_count(text: Column, pii_type: str) -> Column:
    """Count non-overlapping matches for the PII type. Returns 0 for null input."""
    num_matches = F.regexp_count(text, F.lit(VALUE_PATTERNS[pii_type]))
    return F.when(_might_match(text, pii_type), num_matches).otherwise(0).cast("bigint")


def is_flagged(num_matches: Column, num_values: Column) -> Column:
    """Check whether a column's match rate meets the ``FLAG_PERCENTAGE`` threshold."""
    return (num_values > 0) & (num_matches * 100 >= num_values * FLAG_PERCENTAGE)


def _might_match(text: Column, pii_type: str) -> Column:
    """Apply a cheap byte-level prefilter to skip regex evaluation for most cells."""
    if pii_type == "email":
        return text.contains("@")
    return F.octet_length(text) >= _MIN_NUMBER_LENGTHS[pii_type]
