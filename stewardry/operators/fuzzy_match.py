"""Match file columns to warehouse table columns by exact or similar name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions.text import (
    ColumnOrName,
    first_matching_label,
    item_count,
    remove_substrings,
)
from stewardry.operators.column_lineage import get_keyed_columns, with_column_count
from stewardry.operators.relational import percentage, skew_join, union_all
from stewardry.operators.substring import aggregate_containing
from stewardry.sources.schemas import OBJECT_KEY
from stewardry.sources.scratch import materialize, materialize_counting

MATCH_TYPES = ("exact", "similar", "file_only", "table_only")

# Maximum number of columns for which a table's column names are collected and searched as a single array.
MAX_ARRAY_SIZE = 1000


class FuzzyMatch:
    """Match each file's distinct lowercase column names to those of its warehouse table.

    A file column with no exact match falls back to the first table column where one name contains the
    other, or both are equal ignoring ``_`` and ``-``. Tables with up to ``max_array_size`` columns are
    matched using arrays in one row per object. Wider tables use joins, with the same result.

    ``matches`` is the output of ``table_lineage.match_tables``, including each file's ``header``.
    """

    def __init__(
        self,
        matches: DataFrame,
        columns: DataFrame,
        max_array_size: int = MAX_ARRAY_SIZE,
    ) -> None:
        warehouse_matches = matches.filter(F.col("warehouse_qn").isNotNull())
        objects = with_column_count(warehouse_matches, columns, "warehouse").select(
            *OBJECT_KEY,
            F.col("warehouse_qn").alias("table_qn"),
            F.array_distinct(
                F.transform(F.coalesce("header", F.array()), F.lower)
            ).alias("file_names"),
            item_count("header").alias("file_columns"),
            F.col("warehouse_columns").alias("table_columns"),
            (F.col("warehouse_columns") > max_array_size).alias("is_wide"),
        )
        self._objects, self._wide_count = materialize_counting(
            objects, F.col("is_wide")
        )
        self._columns = get_keyed_columns(columns)

    def pairs(self) -> DataFrame:
        """Return one row per file column and per unmatched table column, with its ``match_type``."""
        narrow_objects = self._objects.filter(~F.col("is_wide"))
        column_pairs = _match_with_arrays(
            narrow_objects, self._table_columns(narrow_objects)
        )
        if self._wide_count:
            wide_objects = self._objects.filter("is_wide")
            column_pairs = column_pairs.unionByName(
                _match_with_joins(wide_objects, self._table_columns(wide_objects))
            )
        file_column = F.col("file_column")
        table_column = F.col("table_column")
        match_type = first_matching_label(
            {
                "table_only": file_column.isNull(),
                "file_only": table_column.isNull(),
                "exact": file_column == table_column,
            },
            "similar",
        )
        return column_pairs.withColumn("match_type", match_type)

    def statistics(self) -> DataFrame:
        """Return one row per object, with counts by match type and the percentage of exact matches."""
        counts = {
            f"{name}_count": F.count_if(F.col("match_type") == name)
            for name in MATCH_TYPES
        }
        match_counts = (
            self.pairs()
            .groupBy(*OBJECT_KEY)
            .agg(*(count.alias(name) for name, count in counts.items()))
        )
        column_counts = self._objects.select(
            *OBJECT_KEY, "file_columns", "table_columns"
        )
        exact_percentage = percentage(
            F.col("exact_count"), F.greatest("file_columns", "table_columns")
        )
        return (
            column_counts.join(match_counts, OBJECT_KEY, "left")
            .fillna(0)
            .withColumn("match_percentage", exact_percentage)
        )

    def _table_columns(self, objects: DataFrame) -> DataFrame:
        table_columns = skew_join(
            self._columns,
            objects.select("table_qn").distinct(),
            ["table_qn"],
            "left_semi",
        )
        return table_columns.select(
            "table_qn", "position", F.col("column_key").alias("table_column")
        )


def _strip_separators(name: ColumnOrName) -> Column:
    return remove_substrings(name, "_", "-")


def _match_with_arrays(objects: DataFrame, table_columns: DataFrame) -> DataFrame:
    ordered_names = F.sort_array(F.collect_list(F.struct("position", "table_column")))[
        "table_column"
    ]
    tables = table_columns.groupBy("table_qn").agg(
        F.array_distinct(ordered_names).alias("table_names")
    )

    def find_match(name: Column) -> Column:
        similar_names = F.filter(
            "table_names",
            lambda other: other.contains(name)
            | name.contains(other)
            | (_strip_separators(other) == _strip_separators(name)),
        )
        return F.when(F.array_contains("table_names", name), name).otherwise(
            F.get(similar_names, 0)
        )

    matches = skew_join(objects, tables, ["table_qn"], "left").select(
        *OBJECT_KEY,
        "file_names",
        "table_names",
        F.transform("file_names", find_match).alias("partners"),
    )
    # Append unmatched table columns after the matches, so arrays_zip pads the file side with nulls.
    unmatched = F.array_except(F.coalesce("table_names", F.array()), "partners")
    zipped = F.arrays_zip("file_names", F.concat("partners", unmatched))
    return matches.select(
        *OBJECT_KEY, F.inline(zipped).alias("file_column", "table_column")
    )


def _match_with_joins(objects: DataFrame, table_columns: DataFrame) -> DataFrame:
    file_columns = objects.select(
        *OBJECT_KEY, "table_qn", F.explode("file_names").alias("file_column")
    )
    first_positions = table_columns.groupBy("table_qn", "table_column").agg(
        F.min("position").alias("position")
    )
    distinct_table_columns = materialize(first_positions)
    match_lookup = _find_first_matches(
        file_columns.select("table_qn", "file_column").distinct(),
        distinct_table_columns,
    )
    matches = skew_join(
        file_columns, match_lookup, ["table_qn", "file_column"], "left"
    ).drop("table_qn")
    candidates = skew_join(
        distinct_table_columns, objects.select(*OBJECT_KEY, "table_qn"), ["table_qn"]
    )
    unmatched = candidates.join(matches, [*OBJECT_KEY, "table_column"], "left_anti")
    return union_all(matches, unmatched.select(*OBJECT_KEY, "table_column"))


def _find_first_matches(file_columns: DataFrame, table_columns: DataFrame) -> DataFrame:
    """Return the exact match for each table and file column name, falling back to the first similar table column."""
    file_column = F.col("file_column")
    table_column = F.col("table_column")
    scope = ["table_qn"]

    def select_best_match(name: Column) -> Column:
        return F.min(
            F.struct((table_column != name).alias("inexact"), "position", table_column)
        ).alias("partner")

    table_contains_file = aggregate_containing(
        file_columns.withColumn("needle", file_column),
        table_columns.withColumn("text", table_column),
        select_best_match(F.col("needle")),
        scope=scope,
    ).select(*scope, F.col("needle").alias("file_column"), "partner.*")

    substring_matches = aggregate_containing(
        table_columns.withColumn("needle", table_column),
        file_columns.withColumn("text", file_column),
        F.count("*"),
        scope=scope,
        per=["file_column"],
    ).select(*scope, F.col("needle").alias("table_column"), file_column)
    file_contains_table = skew_join(
        substring_matches, table_columns, [*scope, "table_column"]
    )

    normalized_table_columns = table_columns.groupBy(
        *scope, _strip_separators(table_column).alias("letters")
    ).agg(
        F.min("position").alias("position"),
        F.min_by(table_column, "position").alias("table_column"),
    )
    normalized_file_columns = file_columns.withColumn(
        "letters", _strip_separators(file_column)
    )
    normalized_matches = skew_join(
        normalized_file_columns, normalized_table_columns, [*scope, "letters"]
    )

    candidates = union_all(table_contains_file, file_contains_table, normalized_matches)
    best_matches = candidates.groupBy(*scope, file_column).agg(
        select_best_match(file_column)
    )
    return best_matches.select(*scope, file_column, "partner.table_column")
