"""Table-level lineage inferred by name, from source table to CSV object to warehouse table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions import names
from stewardry.functions.attributes import TABLE, is_active
from stewardry.functions.text import first_matching_label, render
from stewardry.operators.relational import skew_join
from stewardry.settings import Settings

MATCHED = "matched"
SIDES = ("source", "warehouse")

END_TO_END = "etl"
END_TO_END_NAME = "ETL: {table_name} → {table_name}"

# Attribute templates for each process kind, rendered from the columns of a matched object.
_PROCESS_TEMPLATES = {
    END_TO_END: {
        "input_qn": "{source_qn}",
        "output_qn": "{warehouse_qn}",
        "process_name": END_TO_END_NAME,
        "source_url": None,
        "description": "End-to-end lineage from {table_name} to {table_name}, intermediated by S3.",
        "sql_text": "-- {table_name} reaches the warehouse through CSV exports",
    },
    "extract": {
        "input_qn": "{source_qn}",
        "output_qn": "{qualified_name}",
        "process_name": "Extract: {table_name} → {object_key}",
        "source_url": "s3://{bucket_name}/{object_key}",
        "description": "Extract data from PostgreSQL {table_name} to S3 object {object_key}",
        "sql_text": "-- {table_name} is exported to s3://{bucket_name}/{object_key}",
    },
    "load": {
        "input_qn": "{qualified_name}",
        "output_qn": "{warehouse_qn}",
        "process_name": "Load: {object_key} → {table_name}",
        "source_url": None,
        "description": "Load data from S3 object {object_key} to Snowflake table {table_name}",
        "sql_text": "-- {table_name} is loaded from s3://{bucket_name}/{object_key}",
    },
}


def build_table_pairs(assets: DataFrame, settings: Settings) -> DataFrame:
    """Return the ``source_qn`` and ``warehouse_qn`` of the oldest active table on each side, per ``table_name``."""
    connections = {
        "source_qn": settings.source_connection,
        "warehouse_qn": settings.warehouse_connection,
    }
    tables = assets.filter(
        is_active(TABLE) & F.col("connection_name").isin(*connections.values())
    )
    oldest_table_qns = [
        F.min_by(
            "qualified_name",
            F.when(F.col("connection_name") == connection, F.col("asset_id")),
        ).alias(name)
        for name, connection in connections.items()
    ]
    return tables.groupBy(F.col("asset_name").alias("table_name")).agg(
        *oldest_table_qns
    )


def has_both_tables() -> Column:
    """Check whether a table pair or object has both a source and a warehouse table."""
    return F.col("source_qn").isNotNull() & F.col("warehouse_qn").isNotNull()


def explode_by_side(df: DataFrame) -> DataFrame:
    """Explode each table pair or object into one row per ``side``, with that side's ``table_qn``."""
    sides = [
        F.struct(F.lit(side).alias("side"), F.col(f"{side}_qn").alias("table_qn"))
        for side in SIDES
    ]
    return df.select("*", F.inline(F.array(*sides)))


def match_tables(
    objects: DataFrame, assets: DataFrame, settings: Settings
) -> DataFrame:
    """Derive each object's ``table_name``, join the tables with that name, and add the match ``outcome``."""
    with_table_name = objects.withColumn("table_name", names.lineage_table())
    no_source = F.col("source_qn").isNull()
    no_warehouse = F.col("warehouse_qn").isNull()
    outcome = first_matching_label(
        {
            "no_tables": no_source & no_warehouse,
            "no_source": no_source,
            "no_warehouse": no_warehouse,
        },
        MATCHED,
    )
    return skew_join(
        with_table_name, build_table_pairs(assets, settings), ["table_name"], "left"
    ).withColumn("outcome", outcome)


def build_table_processes(matches: DataFrame, connection_qn: str) -> DataFrame:
    """Build one end-to-end process per matched table, and an extract and a load process per matched object.

    ``matches`` is the output of ``match_tables`` and must include the object's ``qualified_name``.
    """
    matched_objects = matches.filter(has_both_tables())
    tables = matched_objects.select(
        "table_name", "source_qn", "warehouse_qn"
    ).distinct()
    processes = tables.select(_explode_processes(END_TO_END)).union(
        matched_objects.select(_explode_processes("extract", "load"))
    )
    return processes.select(
        "process_kind",
        "input_qn",
        "output_qn",
        "process_name",
        F.lit(connection_qn).alias("connection_qn"),
        "source_url",
        "description",
        "sql_text",
    )


def _explode_processes(*kinds: str) -> Column:
    def build_process_struct(kind: str) -> Column:
        attributes = [
            (render(template) if template else F.lit(None).cast("string")).alias(name)
            for name, template in _PROCESS_TEMPLATES[kind].items()
        ]
        return F.struct(F.lit(kind).alias("process_kind"), *attributes)

    return F.inline(F.array(*map(build_process_struct, kinds)))
