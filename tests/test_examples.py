"""Tests against hand-computed results for a small retail dataset. All people and values are synthetic."""

import pytest

from stewardry.queries import files, lineage, personal_data, schemas, tags
from tests.support import SOURCE, WAREHOUSE, collect_dicts, collect_sorted_tuples


@pytest.fixture
def shop(small):
    small.file(
        "customers.v2.csv",
        "CustomerID,ContactName,Postal_Code,Country,Login,Since",
        '1,"Test, Ada",01234,NA,ada@example.com,2020',
        "2,Bo Test,56789,SG,bo@example.com",
    )
    small.table("CUSTOMERS", SOURCE, "customerid", "postal_code", "fax")
    small.table(
        "CUSTOMERS", WAREHOUSE, "CUSTOMERID", "POSTALCODE", "SRC_COUNTRY", "LOADED_AT"
    )
    return small.write()


def test_dotted_object_key_yields_different_mapping_and_lineage_tables(spark, shop):
    objects_df = files.object_discovery(spark, shop)
    assert collect_sorted_tuples(
        objects_df, "mapping_table", "lineage_table", "etag"
    ) == [("CUSTOMERS.V2", "CUSTOMERS", "e")]


def test_schema_inference_returns_types_and_sample_values(spark, shop):
    assert collect_sorted_tuples(
        files.csv_schema_inference(spark, shop),
        "column_no",
        "inferred_type",
        "sample_values",
    ) == [
        (1, "int64", "1, 2"),
        (2, "object", "Test, Ada, Bo Test"),
        (3, "int64", "01234, 56789"),
        (4, "object", "SG"),
        (5, "object", "ada@example.com, bo@example.com"),
        (6, "float64", "2020"),
    ]


def test_rules_classify_pii_and_assign_compliance_tags(spark, shop):
    assert collect_dicts(
        personal_data.rule_classification(spark, shop).drop("bucket_name", "object_key")
    ) == [
        {
            "has_pii": True,
            "pii_types": "phone, name, address, id",
            "sensitive_columns": "CustomerID, ContactName, Postal_Code",
            "sensitivity_level": "High",
            "confidentiality": "High",
            "integrity": "High",
            "availability": "Medium",
            "confidence": 0.85,
        }
    ]
    assigned_tags = collect_sorted_tuples(
        tags.compliance_tag_assignment(spark, shop), "tag_source", "catalog_tags"
    )
    assert assigned_tags == [("rules", "PDPA, Sensitive, GDPR, Customer Data, PII")]


def test_detects_emails_in_column_with_non_pii_name(spark, shop):
    hidden_pii_df = personal_data.hidden_pii_columns(spark, shop)
    assert collect_sorted_tuples(
        hidden_pii_df, "column_name", "pii_type", "match_share", "file_missed"
    ) == [("Login", "email", 1.0, True)]


def test_fuzzy_mapping_matches_similar_column_names(spark, shop):
    assert collect_sorted_tuples(
        schemas.fuzzy_column_mapping(spark, shop),
        "match_type",
        "file_column",
        "table_column",
    ) == [
        ("exact", "customerid", "customerid"),
        ("file_only", "contactname", None),
        ("file_only", "login", None),
        ("file_only", "since", None),
        ("similar", "country", "src_country"),
        ("similar", "postal_code", "postalcode"),
        ("table_only", None, "loaded_at"),
    ]


def test_mapping_description_lists_mappings_schema_and_statistics(spark, shop):
    assert lineage.mapping_description_text(spark, shop).first()[
        "mapping_text"
    ].splitlines() == [
        "Data lineage for CUSTOMERS with detailed column mappings:",
        "",
        "📊 COLUMN MAPPINGS:",
        "  • customerid → CustomerID → CUSTOMERID",
        "  • postal_code → Postal_Code → ❌ No mapping",
        "",
        "📄 S3 SCHEMA (6 columns):",
        "  • CustomerID (int64) [e.g., 1, 2]",
        "  • ContactName (object) [e.g., Test, Ada, Bo Test]",
        "  • Postal_Code (int64) [e.g., 01234, 56789]",
        "  • Country (object) [e.g., SG]",
        "  • Login (object) [e.g., ada@example.com, bo@example.com]",
        "  • ... and 1 more columns",
        "",
        "📈 MAPPING STATISTICS:",
        "  • PostgreSQL columns: 3",
        "  • S3 columns: 6",
        "  • Snowflake columns: 4",
        "  • Successfully mapped: 2",
        "  • Match rate: 66.7%",
    ]


def test_match_rate_rounds_half_to_even(spark, odd_dir):
    mapping_texts = dict(
        collect_sorted_tuples(
            lineage.mapping_description_text(spark, odd_dir),
            "object_key",
            "mapping_text",
        )
    )
    assert mapping_texts["late.csv"].endswith("Match rate: 6.2%")
