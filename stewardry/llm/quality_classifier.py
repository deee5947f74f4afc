"""Learning from labelled documents which texts are good, and scoring a whole corpus."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardry.llm.arrays import iter_text_slices
from stewardry.llm.documents import pack_rows, unpack_rows, row_text
from stewardry.llm.network import Network, fit_network
from stewardry.llm.word_vectors import (
    FEATURE_COUNT,
    learn_word_vectors,
    pool_word_vectors,
)

MIN_SCORE = 0.7


class QualityModel(NamedTuple):
    """Word vectors and the network on top of them. Its size is fixed, about 7 MB."""

    vectors: np.ndarray
    network: Network


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    seed: int = 0,
) -> QualityModel:
    """Learn word vectors from all documents, and the network from those that ``labels`` has a ``quality`` for.

    Only texts are inputs. Labels that are null, are not 0 or 1, contradict each other or name no document
    with words are ignored. An id counts once; if it has several texts, with one of them. Without any
    usable label, every text with words will score 0.5.

    Args:
        max_training_rows: The most labelled documents to train on, chosen by a hash of their ids. It bounds
            the ids that are broadcast and the features that are collected, 400 bytes for each.
    """
    texts = pack_rows(documents).select("doc_id", row_text().alias("text"))
    vectors = learn_word_vectors(texts.select("text"), seed)
    shared = documents.sparkSession.sparkContext.broadcast(vectors)

    def pooled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for portion in iter_text_slices(batch):
                yield pa.array(
                    [
                        row.tobytes()
                        for row in pool_word_vectors(shared.value, batch[portion])
                    ],
                    pa.binary(),
                )

    votes = labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("quality")
    )
    agreed = votes.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    sample = agreed.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
        max_training_rows
    )
    described = texts.join(F.broadcast(sample), "doc_id").withColumn(
        "pooled", F.arrow_udf(pooled, "binary")("text")
    )
    examples = sorted(
        described.groupBy("doc_id", "quality")
        .agg(F.max("pooled").alias("pooled"))
        .collect()
    )

    features = np.frombuffer(
        b"".join(row.pooled for row in examples), np.float32
    ).reshape(-1, FEATURE_COUNT)
    targets = np.array([row.quality for row in examples])
    has_words = features.any(axis=1)
    return QualityModel(
        vectors, fit_network(features[has_words], targets[has_words], seed)
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The documents with their ``score``, the calibrated probability that they are good.

    A null or wordless text scores 0. Each row is scored alone and on its whole text, so ids and repeats
    play no part.
    """
    return unpack_rows(_with_scores(documents, model), score=F.col("score"))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """The rows that ``score_quality`` gives at least ``min_score``, unchanged."""
    return unpack_rows(
        _with_scores(documents, model).filter(F.col("score") >= min_score)
    )


def _with_scores(documents: DataFrame, model: QualityModel) -> DataFrame:
    vectors = documents.sparkSession.sparkContext.broadcast(model.vectors)
    network = model.network

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for portion in iter_text_slices(batch):
                features = pool_word_vectors(vectors.value, batch[portion])
                yield pa.array(network.probabilities(features) * features.any(axis=1))

    # Marked so, the function is run once, and not again for each filter on its result.
    return pack_rows(documents).withColumn(
        "score", F.arrow_udf(score, "double").asNondeterministic()(row_text())
    )
