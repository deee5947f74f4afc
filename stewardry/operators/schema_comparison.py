"""Schema comparison between source and warehouse tables with the same name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions.text import first_matching_label
from stewardry.operators.column_lineage import get_keyed_columns
from stewardry.operators.relational import percentage, skew_join
from stewardry.operators.table_lineage import SIDES, explode_by_side, has_both_tables

_COUNT_COLUMNS = {
    "both": "matching_count",
    "source_only": "source_only_count",
    "warehouse_only": "warehouse_only_count",
}


def get_paired_columns(table_pairs: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the ``get_keyed_columns`` rows of all complete table pairs, with their ``table_name`` and ``side``."""
    return skew_join(
        get_keyed_columns(columns),
        explode_by_side(table_pairs.filter(has_both_tables())),
        ["table_qn"],
    )


def diff_columns(table_pairs: DataFrame, columns: DataFrame) -> DataFrame:
    """Return one row per complete table pair and lowercase column name, with each side's name and data type."""

    def last_column_for_side(side: str) -> Column:
        position = F.when(F.col("side") == side, F.col("position"))
        return F.max_by(F.struct("column_name", "data_type"), position).alias(side)

    presence = first_matching_label(
        {
            "source_only": F.col("warehouse").isNull(),
            "warehouse_only": F.col("source").isNull(),
        },
        "both",
    )
    column_pairs = (
        get_paired_columns(table_pairs, columns)
        .groupBy("table_name", "column_key")
        .agg(*map(last_column_for_side, SIDES))
    )
    return column_pairs.select(
        "table_name",
        "column_key",
        presence.alias("presence"),
        F.col("source.column_name").alias("source_column"),
        F.col("source.data_type").alias("source_type"),
        F.col("warehouse.column_name").alias("warehouse_column"),
        F.col("warehouse.data_type").alias("warehouse_type"),
    )


def compare_tables(table_pairs: DataFrame, columns: DataFrame) -> DataFrame:
    """Return matched and unmatched column counts per table name, or an error for each side whose table is missing."""
    counts = (
        diff_columns(table_pairs, columns)
        .groupBy("table_name")
        .agg(
            *(
                F.count_if(F.col("presence") == presence).alias(name)
                for presence, name in _COUNT_COLUMNS.items()
            )
        )
    )
    max_column_count = F.col("matching_count") + F.greatest(
        "source_only_count", "warehouse_only_count"
    )
    return table_pairs.join(counts, "table_name", "left").select(
        "table_name",
        *(
            F.when(F.col(f"{side}_qn").isNull(), "Table not found").alias(
                f"{side}_error"
            )
            for side in SIDES
        ),
        *(
            F.when(has_both_tables(), F.zeroifnull(name)).alias(name)
            for name in _COUNT_COLUMNS.values()
        ),
        percentage(F.col("matching_count"), max_column_count).alias("match_percentage"),
    )
