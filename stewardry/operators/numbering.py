"""Generate row numbers and surrogate IDs without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.functions.text import ColumnOrName
from stewardry.operators.relational import skew_join
from stewardry.sources.scratch import materialize

# Maximum group size to sort in a single task.
MAX_WINDOW_ROWS = 100_000

_ID_STRIPES = 1 << 16
_APPENDED_ID_OFFSET = 1 << 52


def with_range_partitioned_row_numbers(
    df: DataFrame, group_col: str, order_by: Column, output_col: str
) -> DataFrame:
    """Add 1-based row numbers within groups of any size. ``order_by`` must be unique within each group.

    Rows are range-partitioned evenly and sorted. Each row number is the row's position in its group within the
    partition plus the group's row count in earlier partitions, so the window sees only one row per group and partition.
    """
    sorted_df = df.repartitionByRange(group_col, order_by).sortWithinPartitions(
        group_col, order_by
    )
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = indexed_df.groupBy(group_col, "_slice").agg(
        F.count("*").alias("size"), F.min("_place").alias("start")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(group_col).orderBy("_slice")
    ) - F.col("size")
    offsets = partition_stats.select(
        group_col, "_slice", (preceding_count - F.col("start") + 1).alias("_shift")
    )
    joined_df = indexed_df.join(offsets, [group_col, "_slice"])
    return joined_df.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )


def with_row_numbers(
    df: DataFrame,
    group_col: str,
    orderings: Mapping[str, Column],
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add a per-group row number column for each ordering, handling skewed group sizes.

    Groups of up to ``max_window_rows`` share one shuffle for all orderings; larger groups are range-partitioned.
    """
    row_numbers = {
        output_col: F.row_number()
        .over(Window.partitionBy(group_col).orderBy(order_by))
        .cast("bigint")
        for output_col, order_by in orderings.items()
    }
    skewed_keys = (
        df.groupBy(group_col)
        .count()
        .filter(F.col("count") > max_window_rows)
        .select(group_col)
    )
    if skewed_keys.isEmpty():
        return df.withColumns(row_numbers)
    skewed_df = skew_join(df, skewed_keys, [group_col], "left_semi")
    for output_col, order_by in orderings.items():
        skewed_df = with_range_partitioned_row_numbers(
            skewed_df, group_col, order_by, output_col
        )
    return (
        skew_join(df, skewed_keys, [group_col], "left_anti")
        .withColumns(row_numbers)
        .unionByName(skewed_df)
    )


def surrogate_id(key_cols: Sequence[str]) -> Column:
    """Return a unique positive ID for each row, deterministic for a given set of keys.

    Rows are hashed into buckets, and each bucket is numbered independently with a stride of the bucket count.
    This leaves gaps, but avoids a global sort and keeps IDs unique even when hashes collide.
    """
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(_ID_STRIPES))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*key_cols))
        .cast("bigint")
    )
    return (row_number - 1) * _ID_STRIPES + bucket + 1


def max_id(df: DataFrame, id_column: ColumnOrName) -> Column:
    """Return the maximum ID, or 0 if there is none, as a scalar subquery. Add a ``surrogate_id`` to get unused IDs."""
    return df.agg(F.zeroifnull(F.max(id_column))).scalar()


def max_appended_id(df: DataFrame, id_column: str) -> Column:
    """Like ``max_id``, but with a high lower bound to avoid collisions with future IDs from the table's other writer."""
    return F.greatest(max_id(df, id_column), F.lit(_APPENDED_ID_OFFSET))
