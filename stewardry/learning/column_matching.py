"""Match source columns to renamed warehouse columns using a model trained on existing column lineage."""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stewardry.functions import names
from stewardry.functions.attributes import COLUMN_PROCESS
from stewardry.functions.text import join_non_null
from stewardry.learning.model import TokenModel, is_held_out
from stewardry.learning.tokens import make_token, words
from stewardry.operators import graph
from stewardry.operators.relational import skew_join
from stewardry.operators.schema_comparison import get_paired_columns
from stewardry.sources.scratch import materialize

# Minimum probability required to accept a match.
MIN_SCORE = 0.25

# Approximate maximum number of columns per side compared in one task. Does not affect predictions.
BLOCK_COLUMNS = 256

# A word is a synonym of another if it replaced it in at least this many tables and this fraction of its renames.
_SYNONYM_TABLES = 2
_SYNONYM_SHARE = 0.1


class ColumnMatcher(NamedTuple):
    """The learned ``synonyms`` for each ``word``, and the model that scores column pairs."""

    synonyms: DataFrame
    model: TokenModel

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a matcher saved by ``RenamedColumns.train``."""
        return cls(
            spark.read.parquet(f"{folder}/synonyms"), TokenModel(f"{folder}/model")
        )


class RenamedColumns:
    """Source columns from ``build_table_pairs`` that have no name match in their warehouse table.

    Each is scored against every column of its warehouse table. Wide table pairs are split into a grid
    of blocks distributed across tasks, and only the best candidate from each block is shuffled.
    """

    def __init__(
        self, pairs_df: DataFrame, columns: DataFrame, block_size: int = BLOCK_COLUMNS
    ) -> None:
        is_source = F.col("side") == "source"
        name_window = Window.partitionBy("table_name", "column_key")
        has_name_match = F.min(is_source).over(name_window) != F.max(is_source).over(
            name_window
        )
        features_df = get_paired_columns(pairs_df, columns).select(
            *("table_name", "side", "column_id", "position.ordinal"),
            names.column_qualified_name().alias("path"),
            F.lower("data_type").alias("data_type"),
            words("column_name").alias("words"),
            has_name_match.alias("has_namesake"),
        )
        consonants = F.transform(
            "words", lambda word: F.regexp_replace(word, r"(?<=.)[aeiou]", "")
        )
        features_df = features_df.filter(~is_source | ~F.col("has_namesake"))
        features_df = materialize(
            features_df.withColumns(
                {"outline": consonants, "letters": join_non_null("words", "")}
            )
        )
        self._sources = features_df.filter(is_source)
        self._targets = features_df.filter(~is_source)
        self._grid = features_df.groupBy("table_name").agg(
            F.ceil(F.count_if(is_source) / block_size).alias("source_blocks"),
            F.ceil(F.count_if(~is_source) / block_size).alias("target_blocks"),
        )

    def links(self, processes_df: DataFrame) -> DataFrame:
        """Return the ``source_column_id`` and warehouse ``column_id`` pairs linked by existing lineage."""
        lineage_df = graph.links(processes_df, COLUMN_PROCESS)

        def resolve_endpoints(side: str, columns: DataFrame) -> DataFrame:
            paths_df = lineage_df.select("process_id", F.explode(side).alias("path"))
            return paths_df.join(columns, "path").select(
                "process_id", "table_name", "column_id"
            )

        inputs_df = resolve_endpoints("inputs", self._sources).withColumnRenamed(
            "column_id", "source_column_id"
        )
        links_df = inputs_df.join(
            resolve_endpoints("outputs", self._targets), ["process_id", "table_name"]
        )
        return links_df.select("table_name", "source_column_id", "column_id").distinct()

    def train(self, links_df: DataFrame, folder: str) -> ColumnMatcher | None:
        """Train and save a matcher, using linked columns as positive examples and excluding held-out tables."""
        train_links_df = links_df.filter(~is_held_out("table_name"))
        self._synonyms(train_links_df).write.parquet(f"{folder}/synonyms")
        synonyms_df = links_df.sparkSession.read.parquet(f"{folder}/synonyms")
        sources_df = self._sources.join(
            train_links_df.select(F.col("source_column_id").alias("column_id")),
            "column_id",
            "semi",
        )
        labels_df = train_links_df.withColumn("label", F.lit(1))
        train_df = self._pairs(sources_df, synonyms_df).join(
            labels_df, ["source_column_id", "column_id"], "left"
        )
        model = TokenModel.fit(train_df.fillna(0, ["label"]), f"{folder}/model")
        return model and ColumnMatcher(synonyms_df, model)

    def predict(self, matcher: ColumnMatcher | None, links_df: DataFrame) -> DataFrame:
        """Return one row per source column, with its best match if it scores at least ``MIN_SCORE``.

        Existing links only populate ``has_link`` and do not affect predictions.
        """
        if matcher is None:
            scored_df = links_df.limit(0).withColumn("score", F.lit(0.0))
        else:
            probabilities_df = matcher.model.score(
                self._pairs(self._sources, matcher.synonyms)
            )
            scored_df = probabilities_df.withColumn("score", 1 - F.col("chances")[0])
        best_matches_df = scored_df.groupBy("source_column_id").agg(
            F.max_by("column_id", F.struct("score", "column_id")).alias(
                "predicted_column_id"
            ),
            F.max("score").alias("score"),
        )
        linked_sources_df = links_df.select(
            "source_column_id", F.lit(True).alias("has_link")
        ).distinct()
        return (
            self._sources.groupBy(F.col("column_id").alias("source_column_id"))
            .agg(F.min("table_name").alias("table_name"))
            .join(linked_sources_df, "source_column_id", "left")
            .fillna(False, ["has_link"])
            .withColumn("held_out", is_held_out("table_name"))
            .join(
                best_matches_df.filter(F.col("score") >= MIN_SCORE),
                "source_column_id",
                "left",
            )
        )

    def _synonyms(self, links_df: DataFrame) -> DataFrame:
        sources_df = self._sources.select(
            F.col("column_id").alias("source_column_id"), F.col("words").alias("before")
        )
        renames_df = links_df.join(sources_df, "source_column_id").join(
            self._targets.select("column_id", "words"), "column_id"
        )
        removed_df = renames_df.withColumn(
            "word", F.explode(F.array_except("before", "words"))
        )
        table_count = F.count_distinct("table_name")
        candidates_df = removed_df.withColumn(
            "synonym", F.explode(F.array_except("words", "before"))
        )
        candidates_df = candidates_df.groupBy("word", "synonym").agg(
            table_count.alias("tables")
        )
        frequent_df = skew_join(
            candidates_df,
            removed_df.groupBy("word").agg(table_count.alias("all_tables")),
            ["word"],
        ).filter(
            F.col("tables")
            >= F.greatest(F.col("all_tables") * _SYNONYM_SHARE, F.lit(_SYNONYM_TABLES))
        )
        return frequent_df.groupBy("word").agg(
            F.collect_set("synonym").alias("synonyms")
        )

    def _pairs(self, sources_df: DataFrame, synonyms_df: DataFrame) -> DataFrame:
        """Pair each source column with every column of its warehouse table and compute feature ``tokens``."""
        word_synonyms_df = sources_df.select(
            "column_id", F.explode("words").alias("word")
        ).join(synonyms_df, "word")
        column_synonyms_df = word_synonyms_df.groupBy("column_id").agg(
            F.flatten(F.collect_set("synonyms")).alias("synonyms"),
            F.collect_set("word").alias("replaceable"),
        )
        grid_df = self._grid.filter(F.least("source_blocks", "target_blocks") > 0)

        def assign_blocks(columns: DataFrame, side: str, other_side: str) -> DataFrame:
            return skew_join(columns, grid_df, ["table_name"]).select(
                "table_name",
                F.pmod(F.xxhash64("column_id"), f"{side}_blocks").alias(
                    f"{side}_block"
                ),
                F.explode(
                    F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
                ).alias(f"{other_side}_block"),
                F.struct(*columns.drop("table_name", "side", "path").columns).alias(
                    side
                ),
            )

        pairs_df = assign_blocks(
            sources_df.join(column_synonyms_df, "column_id", "left"), "source", "target"
        ).join(
            assign_blocks(self._targets, "target", "source"),
            ["table_name", "source_block", "target_block"],
        )
        return pairs_df.select(
            F.col("source.column_id").alias("source_column_id"),
            "target.column_id",
            _pair_tokens().alias("tokens"),
        )


def held_out_accuracy(predictions_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return one row with the count of linked, held-out source columns and the prediction accuracy on them."""
    expected_df = links_df.select(
        "source_column_id",
        F.col("column_id").alias("predicted_column_id"),
        F.lit(1).alias("right"),
    )
    test_df = predictions_df.filter(F.col("held_out") & F.col("has_link"))
    evaluated_df = test_df.join(
        expected_df, ["source_column_id", "predicted_column_id"], "left"
    )
    return evaluated_df.agg(
        F.count("*").alias("held_out_columns"),
        F.avg(F.zeroifnull("right")).alias("accuracy"),
    )


def _pair_tokens() -> Column:
    def get_field_pair(field: str) -> tuple[Column, Column]:
        return F.col(f"source.{field}"), F.col(f"target.{field}")

    def get_unmatched_words(left: Column, right: Column) -> Column:
        """Return the words in ``left`` that have no prefix match, in either direction, with a word in ``right``."""
        return F.filter(
            left,
            lambda word: ~F.exists(
                right, lambda x: x.startswith(word) | word.startswith(x)
            ),
        )

    def count_non_synonyms(synonym_field: str, unmatched_words: Column) -> Column:
        return F.size(
            F.array_except(
                unmatched_words, F.coalesce(f"source.{synonym_field}", F.array())
            )
        )

    letters, consonants, word_lists, ordinals = map(
        get_field_pair, ("letters", "outline", "words", "ordinal")
    )
    removed = get_unmatched_words(*word_lists)
    added = get_unmatched_words(*reversed(word_lists))
    log_ordinal_distance = F.floor(
        F.log2(F.abs(ordinals[0].cast("bigint") - ordinals[1]) + 1)
    )
    normalized_edit_distance = F.try_divide(
        F.levenshtein(*letters), F.greatest(*map(F.length, letters))
    )
    return F.array(
        make_token(
            "contains", letters[0].contains(letters[1]), letters[1].contains(letters[0])
        ),
        make_token(
            "outline_gaps",
            F.size(F.array_except(*consonants)),
            F.size(F.array_except(*reversed(consonants))),
        ),
        make_token("word_gaps", F.size(removed), F.size(added)),
        make_token(
            "synonym_gaps",
            count_non_synonyms("replaceable", removed),
            count_non_synonyms("synonyms", added),
        ),
        make_token("has_synonym", F.arrays_overlap("source.synonyms", "target.words")),
        make_token("edits", F.floor(normalized_edit_distance * 5)),
        make_token("ordinals_apart", F.least(log_ordinal_distance, F.lit(3))),
        make_token("types", *get_field_pair("data_type")),
        make_token("taken", "target.has_namesake"),
    )
