"""Reports for auditors and data stewards. Each run writes a new timestamped folder under ``reports``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.operators import inventory, schema_comparison, table_lineage
from stewardry.operators.relational import stringify_arrays
from stewardry.settings import DEFAULTS, Settings
from stewardry.sources.estate import Estate
from stewardry.sources.scratch import materialize

# Write standard CSV that other tools read back unchanged. By default, Spark escapes with a backslash and trims whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def inventory_report_json(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the cataloged assets that contain PII, overall, by source and by type, and write a JSON report.

    Returns the counts as read back from the report.
    """
    return inventory.counts_by_item(write_inventory(Estate(spark, data_dir, settings)))


def inventory_report_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every asset that contains PII, with ratings and tags, and write the inventory as four CSVs."""
    estate = Estate(spark, data_dir, settings)
    counts = materialize(inventory.count_assets(estate.assets))
    sections = {
        "summary": counts.select("summary.*", _generated_at(estate.settings)),
        "by_source": inventory.counts_by_source(counts),
        "by_pii_type": inventory.counts_by_type(counts),
        "sensitive_assets": stringify_arrays(inventory.sensitive_assets(estate.assets)),
    }
    folder = estate.stamped_folder("reports", "pii_inventory")
    for name, df in sections.items():
        df.write.csv(f"{folder.path}/{name}", **CSV_OPTIONS)
    return sections["sensitive_assets"]


def schema_comparison_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the source and warehouse schemas for each table name, and write a JSON report."""
    estate = Estate(spark, data_dir, settings)
    pairs = table_lineage.build_table_pairs(estate.assets, settings)
    folder = estate.stamped_folder("reports", "schema_comparison")
    comparisons = _write_json(
        schema_comparison.compare_tables(pairs, estate.columns), f"{folder.path}/tables"
    )
    summary = {
        "generated_at": estate.settings.now.isoformat(),
        "source_connection": settings.source_connection,
        "warehouse_connection": settings.warehouse_connection,
        "tables_analyzed": comparisons.count(),
    }
    folder.write_json("summary.json", summary)
    return comparisons


def write_inventory(estate: Estate) -> DataFrame:
    """Write the PII inventory of the current catalog as JSON, and return the counts that were written.

    ``counts`` contains one document with the summary, by-source and by-type sections. The
    ``sensitive_assets`` section grows with the catalog, and is written in parallel with one line per asset.
    """
    folder = estate.stamped_folder("reports", "pii_inventory")
    _write_json(
        inventory.sensitive_assets(estate.assets), f"{folder.path}/sensitive_assets"
    )
    counts = inventory.count_assets(estate.assets).select(
        _generated_at(estate.settings), "*"
    )
    return _write_json(counts, f"{folder.path}/counts")


def _write_json(df: DataFrame, path: str) -> DataFrame:
    df.write.json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)


def _generated_at(settings: Settings) -> Column:
    return F.lit(settings.now.isoformat()).alias("generated_at")
