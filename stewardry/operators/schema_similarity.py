"""Set similarity search that matches each file to the table with the most similar column names.

The search is exact and uses Jaccard similarity with prefix filtering. Each set's names are sorted rarest
first. The position of the first name two sets share gives an upper bound on their similarity, so names
that sort late in both, as frequent ones do, are never used as join keys. Candidates with the highest
bounds are scored first, and a file is pruned once no remaining candidate can beat its best match.

Near-duplicate sets are collapsed up front, which does not affect the results.
A name found on only one side adds to a set's size but never to an intersection, so sets are reduced to
their *shared* names. Files that become identical are searched once, only the smallest of such tables is
kept, and a file needs no search if a table consists of exactly its shared names.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions.attributes import TABLE, is_active
from stewardry.functions.text import ColumnOrName, remove_substrings
from stewardry.operators.relational import explode_numbered, skew_join
from stewardry.session import disable_auto_broadcast
from stewardry.sources.schemas import OBJECT_KEY
from stewardry.sources.scratch import materialize

MIN_SIMILARITY = 0.6

# Each pass scores the candidates whose upper bound lies between two consecutive values.
_SIMILARITY_BOUNDS = (2.0, 0.85, 0.7, MIN_SIMILARITY)


def suggest_tables(
    files: DataFrame, assets: DataFrame, columns: DataFrame, connection: str
) -> DataFrame:
    """Match each file's ``header`` to the connection's most similar active table, if any reaches ``MIN_SIMILARITY``."""
    normalized_names = F.array_except(
        F.transform("header", _normalize_name), F.array(F.lit(""))
    )
    with disable_auto_broadcast(files.sparkSession):
        files = materialize(files.select(*OBJECT_KEY, normalized_names.alias("names")))
        file_columns = files.select(
            *OBJECT_KEY,
            F.size("names").alias("file_size"),
            F.explode("names").alias("name")
        )
        table_columns = materialize(
            _get_table_column_names(assets, columns, connection)
        )

        file_sets = materialize(
            _collect_shared_name_sets(file_columns, table_columns, "file_size")
        )
        table_sets = materialize(_collect_table_name_sets(table_columns, file_columns))
        best_matches = _find_best_tables(
            file_sets.drop(*OBJECT_KEY).distinct(), table_sets
        )
        suggestions = skew_join(file_sets, best_matches, ["shared", "file_size"])
        files_with_suggestions = files.join(suggestions, OBJECT_KEY, "left")
        return materialize(
            files_with_suggestions.select(
                *OBJECT_KEY, "candidate_asset_id", "similarity"
            )
        )


def _normalize_name(name: ColumnOrName) -> Column:
    return remove_substrings(F.lower(name), "_", "-", " ")


def _get_table_column_names(
    assets: DataFrame, columns: DataFrame, connection: str
) -> DataFrame:
    tables = assets.filter(is_active(TABLE) & (F.col("connection_name") == connection))
    table_ids = tables.select(F.col("qualified_name").alias("table_qn"), "asset_id")
    normalized = skew_join(
        columns.filter(is_active()), table_ids, ["table_qn"]
    ).withColumn("name", _normalize_name("column_name"))
    return normalized.filter(F.col("name") != "").select("asset_id", "name").distinct()


def _collect_shared_name_sets(
    names: DataFrame, other_names: DataFrame, size_column: str
) -> DataFrame:
    """Collect each set's ``shared`` names, dropping sets with too few to reach the similarity threshold."""
    shared_names = skew_join(
        names, other_names.select("name").distinct(), ["name"], "left_semi"
    )
    name_sets = shared_names.groupBy(names.drop("name").columns).agg(
        F.sort_array(F.collect_list("name")).alias("shared")
    )
    return name_sets.filter(F.size("shared") / F.col(size_column) >= MIN_SIMILARITY)


def _collect_table_name_sets(
    table_columns: DataFrame, file_columns: DataFrame
) -> DataFrame:
    """Return the smallest, then oldest, table per shared name set. Tables too wide for any file are pruned first."""
    max_file_width = file_columns.agg(F.max("file_size")).scalar()
    sizes = table_columns.groupBy("asset_id").agg(F.count("*").alias("table_size"))
    eligible_columns = skew_join(
        table_columns,
        sizes.filter(max_file_width / F.col("table_size") >= MIN_SIMILARITY),
        ["asset_id"],
    )
    grouped = _collect_shared_name_sets(
        eligible_columns, file_columns, "table_size"
    ).groupBy("shared")
    return grouped.agg(F.min(F.struct("table_size", "asset_id")).alias("table")).select(
        "shared", "table.*"
    )


def _find_best_tables(queries: DataFrame, table_sets: DataFrame) -> DataFrame:
    queries = queries.withColumn("search", F.xxhash64("shared", "file_size"))

    def score_pairs(pairs: DataFrame) -> DataFrame:
        joined = pairs.select("search", "asset_id").distinct().join(queries, "search")
        joined = joined.join(
            table_sets.withColumnRenamed("shared", "table_names"), "asset_id"
        )
        similarity = _jaccard_similarity(
            F.size(F.array_intersect("shared", "table_names"))
        )
        return joined.select("search", "asset_id", similarity.alias("similarity"))

    name_counts = (
        table_sets.select(F.explode("shared").alias("name")).groupBy("name").count()
    )
    table_index = materialize(_explode_by_rarity(table_sets, name_counts, "table_rest"))
    index_key = ["name", "table_size", "table_rest"]
    candidates = skew_join(
        _explode_by_rarity(queries, name_counts, "file_rest"),
        table_index.select(*index_key).distinct(),
        ["name"],
    )
    candidates = candidates.withColumn(
        "bound", _jaccard_similarity(F.least("file_rest", "table_rest"))
    )
    candidates = materialize(candidates.filter(F.col("bound") >= MIN_SIMILARITY))

    best_matches = score_pairs(
        queries.join(
            table_sets.filter(F.col("table_size") == F.size("shared")), "shared"
        )
    )
    for upper, lower in pairwise(_SIMILARITY_BOUNDS):
        batch = candidates.filter((F.col("bound") >= lower) & (F.col("bound") < upper))
        viable_candidates = batch.join(
            best_matches.drop("asset_id"), "search", "left"
        ).filter(F.col("bound") > F.zeroifnull("similarity"))
        scores_by_query = best_matches.union(
            score_pairs(viable_candidates.join(table_index, index_key))
        ).groupBy("search")
        best_asset_id = F.min_by("asset_id", F.struct(-F.col("similarity"), "asset_id"))
        best_matches = materialize(
            scores_by_query.agg(
                best_asset_id.alias("asset_id"), F.max("similarity").alias("similarity")
            )
        )
    suggestions = best_matches.filter(
        F.col("similarity") >= MIN_SIMILARITY
    ).withColumnRenamed("asset_id", "candidate_asset_id")
    return queries.join(suggestions, "search").drop("search")


def _jaccard_similarity(overlap: Column) -> Column:
    return overlap / (F.col("file_size") + F.col("table_size") - overlap)


def _explode_by_rarity(
    name_sets: DataFrame, name_counts: DataFrame, suffix_length_alias: str
) -> DataFrame:
    """Return one row per set and name, with its suffix length: the number of names from it onward, rarest first."""
    key_columns = name_sets.drop("shared").columns
    with_counts = skew_join(
        name_sets.select(*key_columns, F.explode("shared").alias("name")),
        name_counts,
        ["name"],
    )
    most_frequent_first = F.sort_array(
        F.collect_list(F.struct("count", "name")), asc=False
    )["name"]
    sorted_sets = with_counts.groupBy(*key_columns).agg(
        most_frequent_first.alias("names")
    )
    return explode_numbered(sorted_sets, "names", suffix_length_alias, "name").drop(
        "names"
    )
