"""A PII classifier for file columns, trained on human-reviewed labels, that requires no hosted LLM.

Its only features are the column name and summary statistics over all of the column's values.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.functions.pii_values import VALUE_TYPES, has_match
from stewardry.functions.text import first_matching_label, join_non_null
from stewardry.learning.model import TokenModel, is_held_out
from stewardry.learning.tokens import make_token, words
from stewardry.operators.answers import NOT_PII
from stewardry.operators.file_scan import (
    COLUMN_KEY,
    Measure,
    compute_column_statistics,
    count_flags,
    pack_flags,
)
from stewardry.operators.relational import last_per_key, union_all
from stewardry.sources.folder import Folder
from stewardry.sources.schemas import OBJECT_KEY

# The model stores weights for every label, so cap the cardinality to reject free-text labels.
MAX_LABELS = 500

_LABELS_FILE = "labels.json"

# Value formats checked in addition to the PII patterns, from most to least specific.
_NUMBER_FORMS = {
    "integer": r"\A-?\d++\z",
    "decimal": r"\A-?\d*+\.\d++\z",
    "date": r"\A\d{4}-\d\d-\d\d",
    "number_and_words": r"\A\d++ \p{L}",
}
_WORD_FORMS = {
    "capitalized_words": r"\A\p{Lu}\p{Ll}++,? \p{Lu}",
    "capitalized_word": r"\A\p{Lu}\p{Ll}",
    "code": r"\A\p{L}++-?\d",
}


class PiiClassifier(NamedTuple):
    """A trained model and its labels, ordered by class index."""

    labels: list[str]
    model: TokenModel

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a classifier saved by ``train``."""
        return cls(
            folder.read_json(_LABELS_FILE)["labels"], TokenModel(f"{folder.path}/model")
        )


def extract_column_features(lines_df: DataFrame) -> DataFrame:
    """Return one row per file column, with feature ``tokens`` for its name and majority value format."""
    formats = [*VALUE_TYPES, *_NUMBER_FORMS, *_WORD_FORMS]

    def pack_length_and_formats(cell: Column) -> Column:
        # Digits and signs sort before all letters, so comparing with "A" skips half of the patterns per cell.
        matches = [has_match(cell, name) for name in VALUE_TYPES]
        matches += [
            (cell < "A") & cell.rlike(pattern) for pattern in _NUMBER_FORMS.values()
        ]
        matches += [
            (cell >= "A") & cell.rlike(pattern) for pattern in _WORD_FORMS.values()
        ]
        return F.shiftleft(F.length(cell).cast("bigint"), len(formats)) + pack_flags(
            matches
        )

    measures = count_flags(formats) | {
        "total_length": Measure(F.sum(F.shiftright("digest", len(formats))), F.sum)
    }
    value_count = F.col("value_count")
    features_df = compute_column_statistics(
        lines_df, pack_length_and_formats, measures
    ).select(
        *COLUMN_KEY,
        "column_name",
        F.filter(words("column_name"), lambda word: ~word.rlike(r"\A\d")).alias(
            "words"
        ),
        first_matching_label(
            {"none": value_count == 0}
            | {name: F.col(name) * 2 > value_count for name in formats},
            "text",
        ).alias("form"),
        F.rint(F.log2(F.try_divide("total_length", value_count)) * 3).alias("length"),
    )
    return features_df.select(
        *COLUMN_KEY, "column_name", _column_tokens().alias("tokens")
    )


def with_labels(features_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Add each column's latest ``reviewed_label``, and set ``held_out`` for about 20% of labeled files."""
    order_by = ["labeled_at", "label_id"]
    latest_df = last_per_key(
        labels_df.withColumnRenamed("pii_label", "reviewed_label"), COLUMN_KEY, order_by
    ).drop(*order_by)
    labeled_df = features_df.join(latest_df, COLUMN_KEY, "left")
    has_labels = F.count("reviewed_label").over(Window.partitionBy(*OBJECT_KEY)) > 0
    return labeled_df.withColumn("held_out", has_labels & is_held_out(*OBJECT_KEY))


def train(labeled_df: DataFrame, folder: Folder) -> PiiClassifier | None:
    """Train and save a classifier on the output of ``with_labels``, excluding held-out and unlabeled rows."""
    train_df = labeled_df.filter(
        ~F.col("held_out") & F.col("reviewed_label").isNotNull()
    )
    labels = sorted(
        label
        for (label,) in train_df.select("reviewed_label")
        .distinct()
        .take(MAX_LABELS + 1)
    )
    if len(labels) > MAX_LABELS:
        raise ValueError(f"column_labels has more than {MAX_LABELS} different labels")
    if not labels:
        return None
    indexed_df = train_df.withColumn(
        "label", F.array_position(F.lit(labels), F.col("reviewed_label")) - 1
    )
    folder.write_json(_LABELS_FILE, {"labels": labels})
    return PiiClassifier(labels, TokenModel.fit(indexed_df, f"{folder.path}/model"))


def predict(features_df: DataFrame, classifier: PiiClassifier | None) -> DataFrame:
    """Replace ``tokens`` with ``predicted_label`` and ``confidence``. Without a classifier, nothing is flagged."""
    if classifier is None:
        return features_df.drop("tokens").withColumns(
            {"predicted_label": F.lit(NOT_PII), "confidence": F.lit(0.0)}
        )
    confidence = F.array_max("chances")
    label = F.element_at(
        F.lit(classifier.labels), F.array_position("chances", confidence).cast("int")
    )
    scored_df = classifier.model.score(features_df).withColumns(
        {"predicted_label": label, "confidence": confidence}
    )
    return scored_df.drop("tokens", "chances")


def held_out_quality(predictions_df: DataFrame) -> DataFrame:
    """Compute per-label precision and recall on the labeled, held-out columns."""
    test_df = predictions_df.filter(
        F.col("held_out") & F.col("reviewed_label").isNotNull()
    )
    is_correct = (F.col("predicted_label") == F.col("reviewed_label")).cast("int")
    outcomes_df = union_all(
        test_df.select(
            F.col("predicted_label").alias("label"), is_correct.alias("when_predicted")
        ),
        test_df.select(
            F.col("reviewed_label").alias("label"), is_correct.alias("when_true")
        ),
    )
    return outcomes_df.groupBy("label").agg(
        F.count("when_true").alias("held_out_columns"),
        F.avg("when_predicted").alias("precision"),
        F.avg("when_true").alias("recall"),
    )


def _column_tokens() -> Column:
    last_word = F.try_element_at("words", F.lit(-1))
    return F.concat(
        F.transform("words", lambda word: make_token("word", word)),
        F.transform(
            "words",
            lambda word, index: make_token("pair", word, F.get("words", index + 1)),
        ),
        F.array(
            make_token("ending", F.right(join_non_null("words", ""), F.lit(5))),
            make_token("form", "form"),
            make_token("form_length", "form", "length"),
            make_token("form_word", "form", last_word),
        ),
    )
