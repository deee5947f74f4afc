"""Streaming query that applies column description edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.operators import edits
from stewardry.operators.relational import last_per_key
from stewardry.settings import DEFAULTS, Settings
from stewardry.sources.estate import Estate
from stewardry.sources.schemas import COLUMN_NAME_KEY
from stewardry.sources.stored import KeyedTable
from stewardry.streaming.runner import for_each_batch, filter_by_batch_keys

_EDITED_COLUMNS_SCHEMA = """
    column_id bigint, user_description string, edit_id bigint, edited_at timestamp, editor string,
    edit_count bigint"""

_REJECTED_EDITS_SCHEMA = """
    edit_id bigint, edited_at timestamp, editor string, table_qn string, column_name string, new_text string,
    reason string"""


def stream_description_edits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert incoming description edits into ``edited_columns``, keeping the latest edit per column.

    A late-arriving older edit is counted but does not change the description. Every batch is saved to
    ``received_column_edits``, and rejected edits go to ``rejected_column_edits`` with the reason.
    """
    estate = Estate(spark, data_dir, settings)
    edit_stream = edits.get_column_edits(estate.stream("description_edits"))
    table = KeyedTable(
        estate.table_folder("edited_columns"),
        _EDITED_COLUMNS_SCHEMA,
        ["column_id"],
        ["edit_count"],
    )

    def apply_edits(batch_df: DataFrame, label: str) -> None:
        # Writing the batch makes Spark commit its deduplication state even on replay. It also moves the joins
        # out of the stateful query, where AQE could not handle skew from a heavily edited column.
        received_df = estate.store("received_column_edits", batch_df, label)
        validated_df = edits.validate_column_edits(
            received_df,
            filter_by_batch_keys(received_df, estate.columns, COLUMN_NAME_KEY),
        ).persist()
        try:
            rejected_edits(estate).upsert(edits.refused(validated_df), label)
            latest_edits = edits.get_latest_valid_column_edits(validated_df)
            combined_df = latest_edits.unionByName(
                filter_by_batch_keys(latest_edits, table.read(), ["column_id"])
            )
            merged_df = last_per_key(
                combined_df,
                ["column_id"],
                edits.EDIT_ORDER,
                F.sum("edit_count").alias("total"),
            )
            table.upsert(
                merged_df.drop("edit_count").withColumnRenamed("total", "edit_count"),
                label,
            )
        finally:
            validated_df.unpersist()

    for_each_batch(estate, "edited_columns", edit_stream, apply_edits)
    return table.read()


def rejected_edits(estate: Estate) -> KeyedTable:
    """Return the table of column edits rejected by the stream."""
    return KeyedTable(
        estate.table_folder("rejected_column_edits"),
        _REJECTED_EDITS_SCHEMA,
        ["edit_id"],
        ["edited_at"],
    )
