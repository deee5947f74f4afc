"""Test the quality classifier on held-out documents, and its components in isolation."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from stewardry.llm.network import fit_network, fit_temperature
from stewardry.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from stewardry.llm.queries import quality_scores
from stewardry.llm.word_vectors import DIMENSIONS, learn_word_vectors, pool_word_vectors
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import (
    collect_dicts,
    run_sql,
    get_shared_tables_dir,
    collect_sorted_tuples,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def example(doc_id):
    """Generate synthetic text that is clean for odd IDs and low quality for even IDs."""
    text = generate_text(doc_id, 30 + doc_id % 50)
    return (
        text
        if doc_id % 2
        else (
            text.upper().replace(" ", "!! ")
            if doc_id % 4
            else f"{generate_text(doc_id, 1)} " * 40
        )
    )


def test_words_with_same_context_have_similar_vectors(spark):
    texts = [
        f"{left} {word} {right}"
        for word in ("cat", "dog")
        for left, right in (("a", "runs"), ("my", "eats"))
    ]
    vectors = learn_word_vectors(
        documents(spark, enumerate([*texts, "pay tax now"])).select("text"), seed=0
    )
    cat, dog, tax = pool_word_vectors(vectors, pa.array(["cat", "dog", "tax"]))[
        :, :DIMENSIONS
    ]
    assert cat @ dog > cat @ tax + 0.3


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).choice([-1.0, 1.0], (600, 2))
    labels = (points[:, 0] == points[:, 1]).astype(float)
    assert np.array_equal(
        fit_network(points[:400], labels[:400], 0).probabilities(points[400:]) > 0.5,
        labels[400:],
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.logistic(size=20_000) < logits
    ) == pytest.approx(3, rel=0.07)


def test_scores_unseen_and_edge_case_documents(spark):
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 200_000)], 1000),
        (None, example(1)),
        (1, example(1)),
    ]
    df = corpora.with_conflicting_columns(
        documents(spark, [*((n, example(n)) for n in range(300)), *edge_case_rows])
    )
    labels = [
        *((n, n % 2) for n in range(200)),
        (1, 1),
        (2, 1),
        (None, 0),
        (250, None),
        (1000, 1),
        (5000, 0),
    ]
    model = fit_quality_model(
        df, spark.createDataFrame(labels, LABELS_SCHEMA), max_training_rows=150
    )
    scored_rows = collect_dicts(score_quality(df, model))
    corpora.assert_conflicting_columns_preserved(scored_rows)
    assert len(scored_rows) == 300 + len(edge_case_rows)
    assert all(
        0 < row["score"] <= 1 if split_words(row["text"]) else row["score"] == 0
        for row in scored_rows
    )
    filtered_df = filter_by_quality(df.filter("doc_id BETWEEN 200 AND 299"), model)
    assert filtered_df.columns == df.columns and collect_sorted_tuples(
        filtered_df, "doc_id"
    ) == [(n,) for n in range(201, 300, 2)]


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_sorted_tuples(
        score_quality(documents(spark, [(1, "text")]), model), "score"
    ) == [(0.5,)]
    assert collect_dicts(score_quality(documents(spark, []), model)) == []


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = get_shared_tables_dir("sf0.01")
    labels = {
        row["doc_id"]: row["quality"]
        for row in run_sql("SELECT * FROM labels", data_dir)
    }
    scored_rows = sorted(quality_scores(spark, data_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.97
    )

    flipped_labels = [
        (doc_id, quality ^ scored_rows[doc_id].held_out)
        for doc_id, quality in labels.items()
    ]
    spark.createDataFrame(flipped_labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == scored_rows
