"""Temperature-based source mixing: a source's weight is its token share raised to an exponent.

An exponent of 1 preserves the corpus distribution, and 0 weights all sources equally. Each source's token
budget is then filled with blocks of its documents, using a new block permutation for every epoch.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stewardry.llm.documents import (
    KEY,
    pack_rows,
    as_generator,
    unpack_rows,
    row_text,
    split_words,
)
from stewardry.llm.totals import with_exclusive_prefix_sum
from stewardry.sources.scratch import materialize

_BISECTIONS = 50


@dataclass(frozen=True)
class MixTarget:
    """Configuration for the target data mix.

    Attributes:
        entropy: Target entropy of the weights, as a fraction of the entropy of uniform weights.
        max_epochs: Maximum number of passes over any source. Takes precedence over the entropy target.
        budget: Total tokens in the mix. Defaults to the corpus token count.
        block_tokens: Mean tokens per block, the unit of permutation.
        token_column: Name of a column of token counts. By default, words are counted.
        seed: Random seed for block assignment and permutation.
    """

    entropy: float = 0.95
    max_epochs: float = 2.0
    budget: int | None = None
    block_tokens: int = 1 << 14
    token_column: str | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1 or self.block_tokens < 1 or self.max_epochs <= 0:
            raise ValueError(
                "entropy must be from 0 to 1, and block_tokens and max_epochs positive"
            )


def mix_sources(documents: DataFrame, target: MixTarget = MixTarget()) -> DataFrame:
    """Sample documents by ``source``, returning one row per document and zero-based ``epoch`` in which it is used.

    Each row also has its ``n_tokens``, the source's ``weight``, and its ``position`` from 0 to 1 in the
    source's budget. Sorting by position interleaves the sources so that any contiguous range has the target mix.
    Each source meets its budget to within one document, and its documents' sample counts differ by at most one.

    A null source is treated as a separate source. Documents without tokens, such as null texts, are dropped.
    Duplicate rows are counted individually and placed consecutively.
    """
    mixed_df = _build_mix(documents, target)
    return unpack_rows(
        mixed_df,
        **{name: F.col(name) for name in ("n_tokens", "weight", "epoch", "position")},
    )


def resample_sources(
    documents: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Return the rows of ``mix_sources`` with only the input columns."""
    return unpack_rows(_build_mix(documents, target))


def solve_exponent(
    totals: np.ndarray, counts: np.ndarray, target_entropy: float, max_upsampling: float
) -> float:
    """Find the largest exponent up to 1 that meets the entropy target, then raise it to satisfy ``max_upsampling``.

    ``counts`` is the number of sources with each of the ``totals``, and ``max_upsampling`` caps the factor by which
    any source's share may grow. Entropy and the largest upsampling factor both decrease as the exponent increases.
    """
    shares = totals / (totals @ counts)

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ counts)

    def is_below_target_entropy(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return (
            -(weights * np.log(weights)) @ counts
            < target_entropy * np.log(counts.sum()) - 1e-12
        )

    return max(
        _bisect_threshold(is_below_target_entropy),
        _bisect_threshold(
            lambda exponent: (compute_weights(exponent) / shares).max()
            <= max_upsampling
        ),
    )


def _build_mix(documents: DataFrame, target: MixTarget) -> DataFrame:
    seed = F.lit(target.seed)
    n_tokens = (
        F.col("row")[target.token_column]
        if target.token_column
        else F.size(split_words(row_text()))
    )
    packed_df = pack_rows(documents).select(
        "row",
        F.struct(F.col("row.source").alias("name")).alias("source"),
        F.xxhash64(seed, *KEY).alias("draw"),
        as_generator(n_tokens.cast("bigint")).alias("n_tokens"),
    )
    packed_df = packed_df.filter(F.col("n_tokens") > 0)
    doc_sizes = materialize(packed_df.drop("row"))
    source_totals = materialize(
        doc_sizes.groupBy("source").agg(F.sum("n_tokens").alias("total"))
    )
    source_budgets = _plan_source_budgets(source_totals, target)

    block_id = F.pmod("draw", F.ceil(F.col("total") / target.block_tokens)).alias(
        "block"
    )
    blocks = (
        doc_sizes.join(source_budgets, "source")
        .groupBy(*source_budgets.columns, block_id)
        .agg(F.sum("n_tokens").alias("size"))
    )
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("budget") / F.col("total")).cast("int") - 1
    )
    epoch_blocks = materialize(
        blocks.filter(F.col("budget") > 0).withColumn("epoch", F.explode(epochs))
    )
    sort_keys = [
        F.col("epoch"),
        F.xxhash64(seed, "source", "epoch", "block"),
        F.col("block"),
    ]
    block_offsets = with_exclusive_prefix_sum(
        epoch_blocks, F.col("source"), sort_keys, "size", "start"
    )
    selected_blocks = block_offsets.filter(F.col("start") < F.col("budget")).drop(
        "total", "size"
    )

    block_window = (
        Window.partitionBy("source", "block")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assignments = packed_df.join(source_totals, "source").select("*", block_id)
    assignments = assignments.withColumn(
        "offset", F.zeroifnull(F.sum("n_tokens").over(block_window))
    )
    doc_start = F.col("start") + F.col("offset")
    mixed_df = assignments.join(
        materialize(selected_blocks), ["source", "block"]
    ).filter(doc_start < F.col("budget"))
    return mixed_df.withColumn("position", doc_start / F.col("budget"))


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Bisect [0, 1] for the threshold above which ``predicate`` is true. Return 1 if it is never true."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _plan_source_budgets(source_totals: DataFrame, target: MixTarget) -> DataFrame:
    """Add each source's sampling ``weight`` and token ``budget``.

    Only distinct totals are collected to the driver, and there are at most sqrt(2 * corpus tokens) of them.
    """
    histogram = sorted(source_totals.groupBy("total").count().collect()) or [
        (target.budget or 1, 1)
    ]
    totals, counts = np.array(histogram, np.float64).T
    corpus_tokens = totals @ counts
    budget = corpus_tokens if target.budget is None else target.budget
    max_epochs = target.max_epochs
    if not 0 < budget <= max_epochs * corpus_tokens:
        raise ValueError(
            f"a budget of {budget:.0f} tokens cannot be filled in {max_epochs} epochs of {corpus_tokens:.0f}"
        )
    exponent = solve_exponent(
        totals, counts, target.entropy, max_epochs * corpus_tokens / budget
    )
    weight = F.pow("total", exponent) / float(totals**exponent @ counts)
    return source_totals.withColumns(
        {"weight": weight, "budget": F.round(weight * float(budget)).cast("bigint")}
    )
