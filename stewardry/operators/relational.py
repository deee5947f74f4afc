"""Deduplication, join and update helpers that tolerate skewed keys."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stewardry.functions.text import ColumnOrName, join_non_null


def last_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return the last row per key by ``order_by``, plus any ``aggregates`` over all rows of that key.

    Using an aggregation reduces the data to one row per key and task before the shuffle, and supports streaming.
    """
    values = F.struct(*(name for name in df.columns if name not in key_columns))
    aggregated = df.groupBy(*key_columns).agg(
        F.max_by(values, F.struct(*order_by)).alias("_last"), *aggregates
    )
    return aggregated.select(
        *("_last.*" if name == "_last" else name for name in aggregated.columns)
    )


def skew_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df`` to ``lookup`` so that adaptive query execution can split skewed keys of ``df`` across tasks.

    Spark only splits a skewed join if both inputs come directly from a shuffle, which is not the case for
    a lookup just aggregated by the join key. Null-safe equality requires a different partitioning than
    that aggregation, forcing a shuffle on both sides. Null keys still never match, and a lookup that
    turns out to be small is still broadcast.
    """
    lookup_keys = {name: f"_lookup_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) & F.col(name).isNotNull()
        for name, alias in lookup_keys.items()
    ]
    return df.join(lookup.withColumnsRenamed(lookup_keys), conditions, how).drop(
        *lookup_keys.values()
    )


def changed(name: str) -> Column:
    """Reference a column of the change record, for use in the assignments of ``get_changed_rows``."""
    return F.col(f"_change.{name}")


def update_rows(
    target: DataFrame, changes: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return ``target`` with matching rows updated from the non-key columns of ``changes`` (at most one row per key)."""
    value_columns = [name for name in changes.columns if name not in key_columns]
    joined = target.join(
        changes.select(*key_columns, F.struct(*value_columns).alias("_change")),
        list(key_columns),
        "left",
    )
    has_change = F.col("_change").isNotNull()
    updates = {
        name: F.when(has_change, changed(name)).otherwise(F.col(name))
        for name in value_columns
    }
    return joined.withColumns(updates).select(*target.columns)


def get_changed_rows(
    target: DataFrame,
    changes: DataFrame,
    key_columns: Sequence[str],
    assignments: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply ``changes`` and return only the rows whose values changed. Assignments default to those of ``update_rows``."""
    value_columns = [name for name in changes.columns if name not in key_columns]
    assignments = assignments or {name: changed(name) for name in value_columns}
    joined = target.join(
        changes.select(*key_columns, F.struct(*value_columns).alias("_change")),
        list(key_columns),
    )
    new_values = F.struct(*(value.alias(name) for name, value in assignments.items()))
    return (
        joined.filter(F.struct(*assignments) != new_values)
        .withColumns(dict(assignments))
        .select(*target.columns)
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_numbered(
    df: DataFrame, array_column: ColumnOrName, position_alias: str, element_alias: str
) -> DataFrame:
    """Explode an array into one row per element, with its 1-based position.

    ``posexplode_outer`` stops Spark from inferring a non-empty filter, which would evaluate the array twice.
    """
    exploded = df.select(
        "*", F.posexplode_outer(array_column).alias(position_alias, element_alias)
    )
    return exploded.filter(F.col(position_alias).isNotNull()).withColumn(
        position_alias, F.col(position_alias) + 1
    )


def stringify_arrays(df: DataFrame) -> DataFrame:
    """Convert every array column to a comma-separated string."""
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns({name: join_non_null(name) for name in array_columns})


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)
