"""Test the sampling exponent against its definition, and source mixing against its token budgets."""

from collections import Counter

import numpy as np
import pytest

from stewardry.llm.mixing import (
    MixTarget,
    mix_sources,
    resample_sources,
    solve_exponent,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples

SCHEMA = "doc_id bigint, source string, text string"
SOURCE_TOTALS = np.array([9000.0, 900.0, 100.0])


def compute_sampling_weights(exponent):
    return SOURCE_TOTALS**exponent / (SOURCE_TOTALS**exponent).sum()


def normalised_entropy(weights):
    return -(weights * np.log(weights)).sum() / np.log(len(weights))


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["web"] * 900 + ["books"] * 90 + [None] * 10
    return spark.createDataFrame(
        [
            (n, source, generate_text(n, 5 + n % 2 * 10))
            for n, source in enumerate(sources)
        ],
        SCHEMA,
    )


def test_exponent_reaches_target_entropy_unless_capped_by_repetition_limit():
    ones = np.ones(3)
    assert normalised_entropy(
        compute_sampling_weights(solve_exponent(SOURCE_TOTALS, ones, 0.9, 100))
    ) == pytest.approx(0.9)
    assert compute_sampling_weights(solve_exponent(SOURCE_TOTALS, ones, 0.9, 4))[
        2
    ] == pytest.approx(0.04)
    assert (
        solve_exponent(SOURCE_TOTALS, ones, 0.1, 4)
        == solve_exponent(SOURCE_TOTALS[:1], ones[:1], 1, 1)
        == 1
    )


def test_each_source_fills_its_budget_epoch_by_epoch(corpus):
    mixed_rows = collect_dicts(
        mix_sources(
            corpus, MixTarget(entropy=0.7, max_epochs=50, budget=8000, block_tokens=100)
        )
    )
    expected_weights = compute_sampling_weights(
        solve_exponent(SOURCE_TOTALS, np.ones(3), 0.7, 100)
    )
    for source, weight, doc_count in zip(
        ["web", "books", None], expected_weights, [900, 90, 10], strict=True
    ):
        source_rows = sorted(
            (row for row in mixed_rows if row["source"] == source),
            key=lambda row: row["position"],
        )
        budget = round(weight * 8000)
        token_offsets = np.cumsum([0, *(row["n_tokens"] for row in source_rows)])
        assert source_rows[0]["weight"] == pytest.approx(weight)
        assert budget <= token_offsets[-1] < budget + 15
        assert [row["position"] for row in source_rows] == pytest.approx(
            token_offsets[:-1] / budget
        )
        assert [row["epoch"] for row in source_rows] == [
            i // doc_count for i in range(len(source_rows))
        ]
        assert len({(row["doc_id"], row["epoch"]) for row in source_rows}) == len(
            source_rows
        )


def test_mix_depends_on_seed_but_not_partitioning(corpus):
    def collect_mix(df, seed):
        return collect_sorted_tuples(
            mix_sources(df, MixTarget(block_tokens=100, seed=seed)),
            "doc_id",
            "epoch",
            "position",
        )

    assert (
        collect_mix(corpus, 1)
        == collect_mix(corpus.repartition(7), 1)
        != collect_mix(corpus, 2)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, "a", "x y"),
        (1, "a", "x"),
        (1, "a", "x"),
        (2, "a", generate_text(1, 100_000)),
    ]
    rows += [(3, "b", None), (4, "b", " ")]
    actual = collect_dicts(
        resample_sources(with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)))
    )
    assert_conflicting_columns_preserved(actual)
    assert Counter(row["doc_id"] for row in actual) == {None: 1, 1: 2, 2: 1}
    assert collect_dicts(mix_sources(spark.createDataFrame([], SCHEMA))) == []


def test_rejects_budget_exceeding_repetition_limit(corpus):
    with pytest.raises(ValueError, match="cannot be filled"):
        mix_sources(
            corpus.selectExpr("*", "2 AS pieces"),
            MixTarget(budget=4001, token_column="pieces"),
        )
