"""Sharding along a Hilbert curve, by built-in functions, so that filters on any of several columns skip files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.llm.documents import let, unpack_rows
from stewardry.llm.totals import with_exclusive_prefix_sum
from stewardry.operators.numbering import with_range_partitioned_row_numbers
from stewardry.sources.scratch import materialize_counting


def assign_shards(
    rows: DataFrame, dimensions: Sequence[str], shard_count: int, bits: int = 6
) -> DataFrame:
    """The rows with their ``curve_index``, their ``shard`` from 0 and their ``slot`` in it, gapless from 0.

    Each dimension, a column of numbers, texts or times, is quantised to ``2 ** bits`` cells by its exact
    quantiles, with nulls lowest. The rows are sorted along the curve through these cells and cut into runs
    whose lengths differ by at most one. Ties, however many, are ordered by a hash of the whole row and may
    be cut anywhere; repeated rows get slots of their own. With fewer rows than shards, some stay empty.
    """
    if shard_count < 1 or not 1 <= bits <= 16 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            "need a shard, a dimension, 1 to 16 bits for each dimension, and at most 63 in all"
        )
    packed = rows.select(F.struct("*").alias("row"))
    values = [F.col("row")[name] for name in dimensions]
    bounds, row_count = _compute_quantiles(packed, values, 1 << bits)
    cells = [
        _find_cell(value, edges, bits)
        for value, edges in zip(values, bounds, strict=True)
    ]
    indexed = packed.withColumns(
        {"curve_index": hilbert_index(cells, bits), "table": F.lit(0)}
    )
    order = F.struct("curve_index", F.xxhash64(F.to_json("row")))
    numbered = with_range_partitioned_row_numbers(indexed, "table", order, "number")
    shard = f"(number - 1) * {shard_count} div {max(row_count, 1)}"
    slot = (
        f"number - 1 - (({shard}) * {row_count} + {shard_count - 1}) div {shard_count}"
    )
    return unpack_rows(
        numbered,
        curve_index=F.col("curve_index"),
        shard=F.expr(shard).cast("int"),
        slot=F.expr(slot),
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new folder, one subfolder per shard and in curve order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def shard_bounds(assigned: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Each shard's ``n_rows``, and the ``min`` and ``max`` of each dimension by which a reader can skip it."""
    bounds = (
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    )
    return assigned.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """The place of a cell on the curve, after Skilling, "Programming the Hilbert curve" (2004)."""
    count = len(cells)

    def level(step: Column) -> Column:
        return bits - 1 - F.floor(step / count).cast("int")

    def is_set(axes: Column, step: Column) -> Column:
        return F.bit_get(axes[step % count], level(step))

    def untwisted(axes: Column, step: Column) -> Column:
        """Below a set bit the first axis is mirrored. Below a clear one it trades places with that bit's axis."""
        below = F.call_function("shiftleft", F.lit(1), level(step)) - 1
        traded = axes[0].bitwiseXOR(axes[step % count]).bitwiseAND(below)

        def flips(axis: Column) -> Column:
            mirror = F.when(
                is_set(axes, step) == 1, F.when(axis == 0, below).otherwise(0)
            )
            return mirror.when((axis == 0) | (axis == step % count), traded).otherwise(
                0
            )

        return F.transform(axes, lambda value, axis: value.bitwiseXOR(flips(axis)))

    def from_gray_code(axes: Column) -> Column:
        def extended(index: Column, step: Column) -> Column:
            return index * 2 + index.bitwiseAND(1).bitwiseXOR(is_set(axes, step))

        return F.aggregate(steps, F.lit(0).cast("bigint"), extended)

    steps = F.sequence(F.lit(0), F.lit(bits * count - 1))
    return F.aggregate(
        steps, F.array(*cells).cast("array<int>"), untwisted, from_gray_code
    )


def _compute_quantiles(
    packed: DataFrame, values: list[Column], cell_count: int
) -> tuple[list[Column], int]:
    """For each dimension the least value of every cell that has one, at most ``cell_count``; and the row count."""

    def entry(axis: int) -> Column:
        alone = (
            F.when(F.lit(place == axis), value).alias(f"value_{place}")
            for place, value in enumerate(values)
        )
        return F.struct(F.lit(axis).alias("axis"), F.struct(*alone).alias("value"))

    axes = range(len(values))
    counts = (
        packed.select(F.inline(F.array(*map(entry, axes))))
        .groupBy("axis", "value")
        .count()
    )
    counts, entry_count = materialize_counting(counts, F.col("count"))
    row_count = entry_count // len(values)
    ranked = with_exclusive_prefix_sum(
        counts, F.col("axis"), [F.col("value")], "count", "before"
    )
    cell = F.expr(
        f"(before + count div 2) * {cell_count} div {max(row_count, 1)}"
    ).alias("cell")
    edges = ranked.groupBy("axis", cell).agg(F.min("value").alias("value")).collect()

    def bounds(axis: int) -> Column:
        kind = counts.schema["value"].dataType[axis].dataType
        own = sorted(
            (edge.cell, edge.value[axis]) for edge in edges if edge.axis == axis
        ) or [(0, None)]
        return F.array(
            [
                F.struct(F.lit(at).alias("cell"), F.lit(low).cast(kind).alias("least"))
                for at, low in own
            ]
        )

    return list(map(bounds, axes)), row_count


def _find_cell(value: Column, edges: Column, bits: int) -> Column:
    """A binary search for the last cell that starts at or below the value."""

    def search(sought: Column) -> Column:
        def narrowed(found: Column, stride: Column) -> Column:
            return F.when(
                F.get(edges, found + stride)["least"] <= sought, found + stride
            ).otherwise(found)

        return edges[
            F.aggregate(
                F.lit([1 << bit for bit in reversed(range(bits))]), F.lit(0), narrowed
            )
        ]["cell"]

    return let(value, search)
