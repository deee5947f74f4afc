"""Queries that build LLM prompts and draft documentation from the responses."""

from pyspark.sql import DataFrame, SparkSession

from stewardry import views
from stewardry.operators import answers, browsing, descriptions, prompts
from stewardry.settings import DEFAULTS, Settings
from stewardry.sources.estate import Estate


def file_description_prompts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one prompt per CSV object requesting a business description."""
    estate = Estate(spark, data_dir, settings)
    return prompts.build_file_prompts(views.object_schemas(estate))


def pii_request_payloads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the JSON table definition and PII classification prompt for each readable object."""
    estate = Estate(spark, data_dir, settings)
    return prompts.build_pii_prompts(views.get_readable_schemas(estate))


def column_description_prompts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one prompt per table requesting descriptions for its undocumented columns."""
    estate = Estate(spark, data_dir, settings)
    return prompts.build_column_prompts(estate.columns)


def glossary_readme_prompts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one prompt per glossary term and category requesting a readme."""
    estate = Estate(spark, data_dir, settings)
    return prompts.build_readme_prompts(browsing.list_glossary(estate.assets)).drop(
        "qualified_name"
    )


def column_description_parse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse LLM responses into one description per column, or an error message if the response is unusable."""
    estate = Estate(spark, data_dir, settings)
    return answers.descriptions_or_errors(
        answers.description_answers(estate.responses), estate.columns
    )


def asset_description_drafts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Draft a description for each table and object from the LLM response, falling back to a default sentence."""
    estate = Estate(spark, data_dir, settings)
    return descriptions.draft_asset_descriptions(estate.assets, estate.responses)


def glossary_readme_drafts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Draft a readme for each glossary item from the LLM response, falling back to an error page."""
    estate = Estate(spark, data_dir, settings)
    return descriptions.draft_readmes(
        browsing.list_glossary(estate.assets), estate.responses
    )
