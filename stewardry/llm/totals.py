"""Distributed corpus-wide sums that avoid a single-task bottleneck."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.llm.arrays import iter_text_chunks
from stewardry.sources.scratch import materialize

_SLICE_CELLS = 4096
_BATCH_SLICES = 32
_SLICE_SCHEMA = "start bigint, cells binary"


def aggregate_text_counters(
    texts: DataFrame, num_counters: int, update: Callable[[np.ndarray, pa.Array], None]
) -> np.ndarray:
    """Build a fixed-size array of integer counters by calling ``update(counters, chunk)`` on every ``text`` chunk.

    Each task computes partial counts, which are summed by slice so that the driver collects only one copy.
    """

    def to_batches(slices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        remaining_starts = iter(slices)
        while starts := list(islice(remaining_starts, _BATCH_SLICES)):
            yield pa.record_batch(
                {
                    "start": starts,
                    "cells": [slices[start].tobytes() for start in starts],
                }
            )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(num_counters, np.int64)
        for chunk in iter_text_chunks(batches):
            update(counters, chunk["text"])
        slices = {
            start: counters[start : start + _SLICE_CELLS]
            for start in range(0, num_counters, _SLICE_CELLS)
        }
        yield from to_batches(
            {start: values for start, values in slices.items() if values.any()}
        )

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, counts in zip(
                batch["start"].to_pylist(), batch["cells"], strict=True
            ):
                sums[start] = sums.get(start, 0) + np.frombuffer(
                    counts.as_buffer(), np.int64
                )
        yield from to_batches(sums)

    merged = materialize(
        texts.mapInArrow(count_partition, _SLICE_SCHEMA)
        .repartition("start")
        .mapInArrow(merge_counts, _SLICE_SCHEMA)
    )
    totals = np.zeros(num_counters, np.int64)
    for start, counts in merged.collect():
        totals[start : start + _SLICE_CELLS] = np.frombuffer(counts, np.int64)
    return totals


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_key: Column,
    order_by: Sequence[Column],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over the preceding rows in each group. Scales to any group size.

    Rows are range-partitioned evenly, and each partition's running sum is offset by the total of earlier ones.
    """
    partitioned = materialize(
        df.withColumn("_group", F.struct(group_key))
        .repartitionByRange("_group", *order_by)
        .withColumn("_slice", F.spark_partition_id())
    )
    subtotals = partitioned.groupBy("_group", "_slice").agg(
        F.sum(value_col).alias("sum")
    )
    offset = F.sum("sum").over(Window.partitionBy("_group").orderBy("_slice")) - F.col(
        "sum"
    )
    window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = partitioned.join(
        subtotals.select("_group", "_slice", offset.alias("_shift")),
        ["_group", "_slice"],
    )
    return with_offsets.select(
        *df.columns,
        (F.col("_shift") + F.zeroifnull(F.sum(value_col).over(window))).alias(
            output_col
        ),
    )
