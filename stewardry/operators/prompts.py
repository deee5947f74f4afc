"""Build LLM prompts, one row per catalog entity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions import schema_text
from stewardry.functions.attributes import (
    DASHBOARD,
    TABLE,
    VIEW,
    effective_description,
    has_description,
    is_active,
)
from stewardry.functions.text import (
    has_text,
    item_count,
    join_non_null,
    last_segment,
    empty_to_null,
    render,
    map_lookup,
)
from stewardry.sources.schemas import OBJECT_KEY

_MAX_DETAILED_COLUMNS = 10

_FILE_PROMPT = """\
A data catalog needs an entry for the file below.

Asset Name: {object_key}
File Type: CSV
Columns: {column_count}

{column_details}
In a few plain sentences for analysts, give a business description of the data, its likely use cases, \
and any data-quality observations that the examples allow."""

_ASSET_PROMPT = """\
A data catalog needs an entry for the {kind} {asset_name} ({qualified_name}).
What it says so far: {current}

In a few plain sentences for analysts, describe what the {kind} holds and what it is used for."""

_PII_PROMPT = """\
Decide for every column of the table defined below whether it holds personal data. Judge by its name \
and its sample values, and give it one of these types: name, contact, location, id, financial, other \
(personal data of any further kind) or not_pii.

Answer with one JSON object of this form and nothing else:
{{"classifications": [{{"table_name": "...", "columns": \
[{{"column_name": "...", "pi_classification_type": "...", "has_pii": true}}]}}]}}

{payload}"""

_COLUMNS_PROMPT = """\
These columns of the table {table_name} have no description yet: {column_list}

Say what each one means to the business, in under 15 words. Answer with one JSON object from the exact \
column names to their descriptions, and nothing else."""

_README_PROMPT = """\
Write a readme in markdown for this {item_type} of a business glossary.

{prompt_context}

Address business readers, and use these sections: {sections}."""

# README sections for each glossary item type.
_README_SECTIONS = {
    "category": "Overview, Purpose, Scope, Usage Guidelines, Related Categories, Governance",
    "term": "Definition, Business Context, Data Context, Usage Examples, Related Terms, Calculation/Rules, "
    "Data Sources, Governance",
}


def build_file_prompts(objects: DataFrame) -> DataFrame:
    """Build a description prompt for each object from its schema."""

    def format_column_detail(column: Column) -> Column:
        return render(
            "- {name}: Examples: {values}\n",
            name=schema_text.typed_name(column),
            values=_format_samples(column),
        )

    column_details = join_non_null(
        F.transform(F.slice("columns", 1, _MAX_DETAILED_COLUMNS), format_column_detail),
        "",
    )
    prompt_inputs = objects.select(
        *OBJECT_KEY,
        item_count("columns").alias("column_count"),
        column_details.alias("column_details")
    )
    return prompt_inputs.withColumn("prompt", render(_FILE_PROMPT))


def build_pii_prompts(schemas: DataFrame) -> DataFrame:
    """Build a column-level PII classification prompt for each readable file, with its schema as a JSON ``payload``."""

    def build_column_definition(column: Column) -> Column:
        return F.struct(
            column["column_name"].alias("column_name"),
            render("{object_key}.{name}", name=column["column_name"]).alias(
                "column_qualified_name"
            ),
            render("Sample values: {values}", values=_format_samples(column)).alias(
                "column_description"
            ),
            column["inferred_type"].alias("column_data_type"),
        )

    column_count = item_count("columns")
    description = render(
        "S3 object containing data with {count} columns", count=column_count
    ).alias("table_description")
    table_definition = F.struct(
        F.col("object_key").alias("table_name"),
        description,
        F.transform("columns", build_column_definition).alias("columns"),
    )
    payload = F.to_json(F.array(table_definition)).alias("payload")
    prompt_inputs = schemas.select(
        *OBJECT_KEY, column_count.alias("column_count"), description, payload
    )
    return prompt_inputs.withColumn("prompt", render(_PII_PROMPT))


def build_asset_prompts(assets: DataFrame) -> DataFrame:
    """Build a description prompt for each active table, view and dashboard."""
    prompt = render(
        _ASSET_PROMPT,
        kind=F.lower("type_name"),
        current=_description_or_placeholder(effective_description()),
    )
    return assets.filter(is_active(TABLE, VIEW, DASHBOARD)).select(
        "qualified_name", prompt.alias("prompt")
    )


def build_column_prompts(columns: DataFrame) -> DataFrame:
    """Build one prompt per table requesting its missing column descriptions."""
    undocumented_by_table = columns.filter(~has_description()).groupBy("table_qn")
    column_names = undocumented_by_table.agg(
        F.sort_array(F.collect_list("column_name")).alias("names")
    )
    prompt_inputs = column_names.select(
        "table_qn",
        last_segment("table_qn").alias("table_name"),
        item_count("names").alias("column_count"),
        join_non_null("names").alias("column_list"),
    )
    return prompt_inputs.withColumn("prompt", render(_COLUMNS_PROMPT))


def file_column_prompts(objects: DataFrame) -> DataFrame:
    """Build one prompt per object with a ``header``, requesting descriptions of all its columns."""
    prompt = render(
        _COLUMNS_PROMPT,
        table_name=last_segment("object_key"),
        column_list=join_non_null("header"),
    )
    return objects.filter(F.col("header").isNotNull()).select(
        *OBJECT_KEY, prompt.alias("prompt")
    )


def build_readme_prompts(glossary: DataFrame) -> DataFrame:
    """Build a README prompt for each named item from ``browsing.list_glossary``."""
    context = render(
        "{kind} Name: {asset_name}\nCurrent Description: {current}",
        kind=map_lookup("item_type", {"category": "Category", "term": "Term"}),
        current=_description_or_placeholder(F.col("description")),
    )
    named_items = glossary.filter(has_text("asset_name"))
    prompt_inputs = named_items.select(
        "asset_id", "qualified_name", "item_type", context.alias("prompt_context")
    )
    return prompt_inputs.withColumn(
        "prompt",
        render(_README_PROMPT, sections=map_lookup("item_type", _README_SECTIONS)),
    )


def _format_samples(column: Column) -> Column:
    return F.coalesce(empty_to_null(join_non_null(column["samples"])), F.lit("N/A"))


def _description_or_placeholder(description: Column) -> Column:
    return F.coalesce(empty_to_null(description), F.lit("No description provided"))
