"""Shared model utilities: logistic regression over tokens and a deterministic holdout split."""

import math
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.sources.scratch import materialize_counting

_FEATURE_COUNT = 1 << 14
_EXAMPLES_PER_TASK = 100_000
_ITERATIONS = 20
_REGULARIZATION = 0.01
_FOLDS = 5


def is_held_out(*key_cols: str) -> Column:
    """Check whether the key hashes into the holdout set, which covers about 20% of keys."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(_FOLDS)) == 0


class TokenModel:
    """Predicts a zero-based class index from the string array in the ``tokens`` column."""

    def __init__(self, path: str) -> None:
        """Load the model that ``fit`` saved at this path."""
        self._regression = LogisticRegressionModel.load(path)

    @classmethod
    def fit(cls, train_df: DataFrame, path: str) -> Self | None:
        """Train on the ``tokens`` and ``label`` columns and save the model to a new folder.

        The returned model is reloaded from storage, because the fitted instance would serialize its
        training data into every task. Returns None if there are no training examples.
        """
        weighted_df, row_count = materialize_counting(
            train_df.groupBy("tokens", "label").count()
        )
        if not row_count:
            return None
        # Partitioning and ordering depend only on the data, so the sums and the model are reproducible.
        partitioned_df = weighted_df.repartition(
            math.ceil(row_count / _EXAMPLES_PER_TASK), "tokens"
        )
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="count",
            maxIter=_ITERATIONS,
            regParam=_REGULARIZATION,
        )
        estimator.fit(
            _hash_features(partitioned_df.sortWithinPartitions("tokens", "label"))
        ).save(path)
        return cls(path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``chances``, an array of class probabilities, without triggering a shuffle."""
        scored_df = self._regression.transform(_hash_features(df))
        return scored_df.select(
            *df.columns, vector_to_array("probability").alias("chances")
        )


def _hash_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        numFeatures=_FEATURE_COUNT, binary=True, inputCol="tokens", outputCol="features"
    ).transform(df)
