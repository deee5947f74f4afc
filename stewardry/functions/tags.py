"""Derive compliance tags from classifications and map them to catalog tags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stewardry.functions.text import (
    contains_any,
    join_non_null,
    matching_labels,
    map_lookup,
)

# The display name of each regulatory tag.
DISPLAY_NAMES = {
    "singapore_pdpa": "Singapore Personal Data Protection Act",
    "indonesia_pp71": "Indonesia PP No. 71/2019",
    "gdpr_equivalent": "GDPR Equivalent Protection",
    "financial_sensitive": "Financial Sensitive Data",
    "customer_data": "Customer Data Protection Required",
    "hr_restricted": "HR Data - Restricted Access",
    "transaction_audit": "Transaction Data - Audit Required",
}

# Supported catalog tags, the regulatory-to-catalog tag mapping, and the regulatory tags that imply 'PII'.
CATALOG_TAGS = (
    "PII",
    "GDPR",
    "PDPA",
    "Sensitive",
    "Financial",
    "Customer Data",
    "Personal Information",
)
CATALOG_EQUIVALENTS = {
    "singapore_pdpa": "PDPA",
    "indonesia_pp71": "Sensitive",
    "gdpr_equivalent": "GDPR",
    "financial_sensitive": "Financial",
    "customer_data": "Customer Data",
    "hr_restricted": "Sensitive",
    "transaction_audit": "Financial",
}
PRIVACY_LAWS = ("singapore_pdpa", "indonesia_pp71", "gdpr_equivalent")

# Substrings of lowercased column names that trigger each tag when no classification is available.
TAG_KEYWORDS = {
    "singapore_pdpa": ("email", "phone", "name", "address", "contact"),
    "financial_sensitive": ("account", "payment", "credit", "bank", "financial"),
    "gdpr_equivalent": ("customer", "client", "user"),
    "indonesia_pp71": ("id",),
}


def rule_tags(pii_types: Column, sensitive_columns: Column) -> Column:
    """Return regulatory tags for the distinct PII types detected by the name-based rules."""
    return matching_labels(
        {
            "singapore_pdpa": _contains_any(
                pii_types, "email", "phone", "name", "address", "id"
            ),
            "indonesia_pp71": _contains_any(pii_types, "email", "id", "financial"),
            "gdpr_equivalent": _is_identifying(pii_types),
            "financial_sensitive": _contains_any(pii_types, "financial"),
            "customer_data": _contains_any(pii_types, "name")
            | _mentions_customers(sensitive_columns),
        }
    )


def model_tags(pii_types: Column, sensitive_columns: Column) -> Column:
    """Return catalog tags for the distinct PII types detected by the LLM."""
    has_pii = F.size(pii_types) > 0
    return matching_labels(
        {
            "PII": has_pii,
            "PDPA": _contains_any(pii_types, "name", "contact", "location"),
            "GDPR": _is_identifying(pii_types),
            "Financial": _contains_any(pii_types, "financial"),
            "Customer Data": _contains_any(pii_types, "name", "id")
            | _mentions_customers(sensitive_columns),
            "Sensitive": has_pii,
        }
    )


def keyword_tags(column_names: Column, object_key: Column) -> Column:
    """Infer regulatory tags using only keywords in an object's column names and key."""
    names = F.lower(join_non_null(column_names))
    conditions = {
        tag: contains_any(names, keywords) for tag, keywords in TAG_KEYWORDS.items()
    }
    conditions["indonesia_pp71"] |= F.lower(object_key).contains("indonesia")
    return matching_labels(conditions)


def catalog_tags(raw_tags: Column) -> Column:
    """Map raw tags to catalog tags, dropping unknown tags and preserving order and duplicates."""
    tag_mapping = CATALOG_EQUIVALENTS | {tag: tag for tag in CATALOG_TAGS}
    tags = F.array_compact(
        F.transform(raw_tags, lambda tag: map_lookup(tag, tag_mapping))
    )
    needs_pii_tag = _contains_any(raw_tags, *PRIVACY_LAWS) & ~_contains_any(
        raw_tags, "PII"
    )
    return F.concat(tags, matching_labels({"PII": needs_pii_tag}))


def _contains_any(items: Column, *values: str) -> Column:
    return F.arrays_overlap(items, F.lit(list(values))).eqNullSafe(True)


def _is_identifying(pii_types: Column) -> Column:
    return _contains_any(pii_types, "name") & (F.size(pii_types) > 1)


def _mentions_customers(column_names: Column) -> Column:
    return F.lower(join_non_null(column_names)).contains("customer")
