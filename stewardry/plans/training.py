"""Jobs that train a model on the estate's data, save it under ``models``, and generate predictions.

Each model folder contains the trained artifacts and ``held_out_quality`` metrics as JSON. Pass that
folder as ``saved_model`` to run inference without retraining.
"""

from pyspark.sql import DataFrame, SparkSession

from stewardry.learning import column_matching, pii_columns
from stewardry.operators import table_lineage
from stewardry.settings import DEFAULTS, Settings
from stewardry.sources.estate import Estate
from stewardry.sources.folder import Folder
from stewardry.sources.scratch import materialize


def learned_column_pii_classifier(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    saved_model: str | None = None,
) -> DataFrame:
    """Train a PII classifier on manual labels, and classify every file column by its name and values.

    Holds out 20% of the labeled files to measure precision and recall per label.
    """
    estate = Estate(spark, data_dir, settings)
    features = pii_columns.extract_column_features(estate.lines)
    labeled_features = materialize(
        pii_columns.with_labels(features, estate.read("column_labels"))
    )
    if saved_model:
        return pii_columns.predict(
            labeled_features, pii_columns.PiiClassifier.load(Folder(spark, saved_model))
        )
    folder = estate.stamped_folder("models", "column_pii_classifier")
    predictions = pii_columns.predict(
        labeled_features, pii_columns.train(labeled_features, folder)
    )
    pii_columns.held_out_quality(predictions).write.json(
        f"{folder.path}/held_out_quality"
    )
    return predictions


def learned_column_matcher(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    saved_model: str | None = None,
) -> DataFrame:
    """Train a model on the stored column lineage to match source columns that were renamed in the warehouse.

    Holds out the links of 20% of the table pairs to measure accuracy.
    """
    estate = Estate(spark, data_dir, settings)
    renamed_columns = column_matching.RenamedColumns(
        table_lineage.build_table_pairs(estate.assets, settings), estate.columns
    )
    links = materialize(renamed_columns.links(estate.processes))
    if saved_model:
        return renamed_columns.predict(
            column_matching.ColumnMatcher.load(spark, saved_model), links
        )
    model_path = estate.stamped_folder("models", "column_matcher").path
    predictions = materialize(
        renamed_columns.predict(renamed_columns.train(links, model_path), links)
    )
    column_matching.held_out_accuracy(predictions, links).write.json(
        f"{model_path}/held_out_quality"
    )
    return predictions
