"""Schema definitions and validation for the input tables."""

from pyspark.sql.types import StructType

# Composite key that identifies both a bucket object and its file content.
OBJECT_KEY = ["bucket_name", "object_key"]

# Join key that edits and model responses use to reference a catalog column.
COLUMN_NAME_KEY = ["table_qn", "column_name"]

SCHEMAS = {
    "object_listings": """
        listing_id bigint, listed_at timestamp, bucket_name string, object_key string, size_bytes bigint,
        last_modified timestamp, etag string, storage_class string, content_type string""",
    "file_lines": "bucket_name string, object_key string, line_no bigint, line_text string",
    "scan_state": "bucket_name string, last_run string",
    "catalog_assets": """
        asset_id bigint, type_name string, asset_name string, qualified_name string, connection_name string,
        bucket_name string, category_qn string, status string, description string, user_description string,
        readme string, owner_users array<string>, owner_groups array<string>, certificate_status string,
        announcement struct<title: string, message: string>, tag_names array<string>,
        pii_metadata struct<has_pii: string, pii_types: string, sensitivity_level: string,
                            sensitive_columns: string>,
        cia_rating struct<confidentiality: string, integrity: string, availability: string>,
        created_by string, updated_by string, create_time_ms bigint, update_time_ms bigint""",
    "catalog_columns": """
        column_id bigint, table_qn string, column_name string, data_type string, ordinal int, status string,
        description string, user_description string""",
    "lineage_processes": """
        process_id bigint, type_name string, process_name string, connection_qn string, status string,
        input_qns array<string>, output_qns array<string>, parent_id bigint, create_time_ms bigint""",
    "model_responses": """
        response_id bigint, responded_at timestamp, task_name string, subject_qn string,
        response_text string, error_message string""",
    "description_edits": """
        edit_id bigint, edited_at timestamp, editor string, edit_kind string, asset_qn string,
        column_name string, new_text string, has_changes boolean""",
    "column_dictionary": "table_name string, column_name string, description string",
    "column_labels": """
        label_id bigint, labeled_at timestamp, bucket_name string, object_key string, column_no int,
        pii_label string""",
    "lookup_requests": """
        request_id bigint, requested_at timestamp, request_kind string, asset_type string, asset_qn string""",
    "run_metrics": """
        metric_id bigint, run_id bigint, bucket_name string, operation_name string, start_time timestamp,
        end_time timestamp, duration_s double, succeeded boolean, error_message string,
        metadata_json string""",
    "documents": "doc_id bigint, text string",
    "pages": "page_id bigint, html string",
    "conversations": "conv_id bigint, text string",
}

# Columns that jobs add to the stored copy of a table. They read as null from an input that lacks them.
ADDED_COLUMNS = {
    "catalog_assets": """
        object_metadata struct<arn: string, size_bytes: bigint, last_modified: timestamp, etag: string,
                               storage_class: string, content_type: string>,
        classification_confidence string, classified_at timestamp""",
    "lineage_processes": "description string, sql_text string, source_url string",
    "model_responses": "prompt_hash bigint",
}

# Log tables that jobs append to. Appended rows are read together with the input, which may keep growing.
APPEND_ONLY_TABLES = ("object_listings", "model_responses", "run_metrics")


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def stored_schema(table: str) -> str:
    """Return the DDL for the table's declared columns, followed by those that jobs add."""
    return (
        f"{SCHEMAS[table]}, {ADDED_COLUMNS[table]}"
        if table in ADDED_COLUMNS
        else SCHEMAS[table]
    )


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[table])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")
