"""Exact byte-level substring deduplication: remove long passages that occur earlier in the corpus.

A *window* is a substring of the minimum length. The corpus is too large to index on one machine, so windows
are partitioned to colocate identical ones. A window's *anchor* is its minimizer (the shorter substring with
the lowest hash), which adjacent windows usually share. If an anchor occurs once, its windows are unique.
Every other anchor uses one of its locations as a bucket key (``home``), so a passage and its duplicates are
shuffled to the same bucket as long contiguous *regions*. Each shard is therefore highly repetitive, and a
run-length index finds its duplicates. Hashes are only used for partitioning; matching compares bytes.

Oversized buckets are salted into sub-buckets (``lane``). The first occurrence of a window in each sub-bucket
goes through another pass with longer anchors to separate false candidates, until no bucket needs splitting.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.llm.arrays import (
    HASH_MULTIPLIER,
    uint64_windows,
    flatten_bytes,
    mask_leading_bytes,
    slice_by_cost,
    run_start_mask,
    mix64,
    iter_text_chunks,
    iter_text_slices,
)
from stewardry.llm.documents import KEY, pack_rows, let, unpack_rows, row_text
from stewardry.llm.run_length_index import build_index, has_earlier_occurrence
from stewardry.operators.relational import union_all
from stewardry.sources.scratch import materialize, materialize_counting

# ``at`` packs the document variant (high bits) and byte offset (low bits), so (doc_id, at) orders all bytes.
_OFFSET_BITS = 32
_CHUNK_KEY = ["doc_id", "at"]
_SPAN_SCHEMA = "doc_id bigint, at bigint, first int, end int"

_ANCHOR_CHUNK_BYTES = 1 << 16
_POSITION_MASK = np.uint64((1 << 20) - 1)


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Deduplicate passages, adding ``removed_spans`` (byte offsets ``first`` to ``end``) and ``kept_bytes``.

    A byte of the UTF-8 text is removed if it is in a window of ``min_bytes`` that also starts earlier, in the
    same document or one with a smaller ``doc_id``. Windows are matched against the original input, may overlap
    and never cross documents. A removal may split a character, so the remainder is returned as bytes. Nothing
    is removed from null, empty or shorter texts. Duplicate rows count as one and all get the same result.

    Args:
        shard_bytes: Approximate maximum text size per index. Building an index takes 100 times as much
            memory. Does not affect the result.
    """
    if not 1 <= min_bytes <= min(shard_bytes // 8, _ANCHOR_CHUNK_BYTES):
        raise ValueError(
            "min_bytes must be from 1 to 65536, and at most an eighth of shard_bytes"
        )
    packed = pack_rows(documents)
    chunks = _split_into_chunks(
        packed, min_bytes, min(shard_bytes // 8, _ANCHOR_CHUNK_BYTES)
    )
    # Limit the windows per bucket so that a full sub-bucket must be mostly duplicates, which ensures termination.
    bucket_width = shard_bytes // (4 * min_bytes)
    duplicate_runs = []
    for anchor_bytes in chain(
        [(min_bytes + 2) // 3, (4 * min_bytes + 4) // 5], repeat(min_bytes)
    ):
        regions = materialize(
            _find_candidate_regions(chunks, min_bytes, anchor_bytes, bucket_width)
        )
        partitioned = _partition_regions(chunks, regions, min_bytes, shard_bytes)
        mark_duplicates = partial(
            _mark_repeated_windows, min_bytes=min_bytes, least_bytes=shard_bytes // 8
        )
        runs, unresolved_count = materialize_counting(
            partitioned.mapInArrow(mark_duplicates, f"{_SPAN_SCHEMA}, text binary"),
            F.isnotnull("text"),
        )
        duplicate_runs.append(runs.filter(F.isnull("text")))
        if not unresolved_count:
            break
        chunks = runs.filter(F.isnotnull("text")).select(
            "doc_id", (F.col("at") + F.col("first")).alias("at"), "text"
        )

    offset = F.col("at") % (1 << _OFFSET_BITS)
    span = F.struct(
        (offset + F.col("first")).alias("first"),
        (offset + F.col("end") + min_bytes - 1).alias("end"),
    )
    by_document = union_all(*duplicate_runs).groupBy(
        "doc_id", F.shiftright("at", _OFFSET_BITS).alias("variant")
    )
    spans = by_document.agg(_merged(F.collect_set(span)).alias("spans"))
    removed_spans = F.coalesce("spans", F.array())
    kept_bytes = F.arrow_udf(_remove_spans, "binary")(
        row_text().cast("binary"), removed_spans
    )
    return unpack_rows(
        packed.join(spans, KEY, "left"),
        removed_spans=removed_spans,
        kept_bytes=kept_bytes,
    )


def _split_into_chunks(df: DataFrame, min_bytes: int, stride: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded size, so that each window is in exactly one chunk."""
    texts = df.select(*KEY, row_text().cast("binary").alias("text")).filter(
        F.length("text") >= min_bytes
    )
    exploded = texts.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.length("text") - min_bytes, F.lit(stride))),
    )
    return exploded.select(
        "doc_id",
        (F.shiftleft("variant", _OFFSET_BITS) + F.col("start")).alias("at"),
        F.substring("text", F.col("start") + 1, stride + min_bytes - 1).alias("text"),
    )


def _find_candidate_regions(
    chunks: DataFrame, min_bytes: int, anchor_bytes: int, bucket_width: int
) -> DataFrame:
    """Find each chunk's runs of windows that may occur more than once, with their bucket keys (``home``)."""
    find_runs = partial(_anchor_runs, min_bytes=min_bytes, anchor_bytes=anchor_bytes)
    runs = chunks.mapInArrow(find_runs, f"{_SPAN_SCHEMA}, anchor bigint, uses int")
    bucket_key = F.xxhash64("doc_id", F.expr(f"(at + first) div {bucket_width}"))
    anchors = runs.groupBy("anchor").agg(
        F.sum("uses").alias("uses"), F.min(bucket_key).alias("home")
    )
    anchor_buckets = materialize(anchors.filter(F.col("uses") > 1).drop("uses"))
    by_chunk = runs.join(anchor_buckets, "anchor").groupBy(*_CHUNK_KEY)
    return by_chunk.agg(
        _merged(F.collect_set(F.struct("first", "end", "home")), "home").alias(
            "regions"
        )
    )


def _partition_regions(
    chunks: DataFrame, regions: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Partition region texts by sub-bucket (``lane``), in corpus order. ``is_split`` flags salted buckets."""
    size = F.col("end") - F.col("first") + (min_bytes - 1)
    salt_count = F.col("lanes")
    buckets = (
        regions.select(F.inline("regions"))
        .groupBy("home")
        .agg(F.ceil(F.sum(size) / shard_bytes).alias("lanes"))
    )
    texts = chunks.join(regions, _CHUNK_KEY).select(
        *_CHUNK_KEY, "text", F.inline("regions")
    )
    texts = texts.withColumns(
        {
            "at": F.col("at") + F.col("first"),
            "text": F.substring("text", F.col("first") + 1, size),
        }
    )
    salted_key = F.xxhash64("home", F.pmod(F.xxhash64(*_CHUNK_KEY), salt_count))
    salted = texts.join(materialize(buckets.filter(salt_count > 1)), "home", "left")
    salted = salted.select(
        salted_key.alias("lane"),
        *_CHUNK_KEY,
        "text",
        salt_count.isNotNull().alias("is_split"),
    )
    return salted.repartition("lane").sortWithinPartitions("lane", *_CHUNK_KEY)


def _merged(spans: Column, *match_fields: str) -> Column:
    """Sort spans and merge adjacent or overlapping ones with equal ``match_fields``. Spans must not be nested."""

    def is_boundary(left: Column, right: Column) -> Column:
        can_merge = right["first"] <= left["end"]
        for name in match_fields:
            can_merge &= left[name] == right[name]
        return ~can_merge.eqNullSafe(True)

    def merge_sorted(sorted_spans: Column) -> Column:
        first_spans = F.filter(
            sorted_spans, lambda span, i: is_boundary(F.get(sorted_spans, i - 1), span)
        )
        last_spans = F.filter(
            sorted_spans, lambda span, i: is_boundary(span, F.get(sorted_spans, i + 1))
        )
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("end", last["end"]),
        )

    return let(F.sort_array(spans), merge_sorted)


def _anchor_runs(
    batches: Iterable[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each run of windows that share an ``anchor``, with its number of distinct anchor positions (``uses``)."""
    for batch in iter_text_chunks(batches, _ANCHOR_CHUNK_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        hashes = _substring_hashes(data, anchor_bytes)
        # Store the position in the low bits so that ties on the minimum hash go to the leftmost position.
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for shift in _doubling_shifts(1, min_bytes - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])

        is_change = run_start_mask(minimizers)
        is_change[offsets[:-1]] = True
        change_points = np.flatnonzero(is_change)
        chunk_idx = np.searchsorted(offsets, change_points, "right") - 1
        window_ends = offsets[1:] - min_bytes + 1
        in_bounds = change_points < window_ends[chunk_idx]
        change_points = change_points[in_bounds]
        chunk_idx = chunk_idx[in_bounds]
        anchors = hashes[minimizers[change_points] & _POSITION_MASK].view(np.int64)

        run_starts = np.flatnonzero(run_start_mask(chunk_idx, anchors))
        starts = change_points[run_starts]
        chunk_idx = chunk_idx[run_starts]
        ends = np.minimum(np.append(starts[1:], len(data)), window_ends[chunk_idx])
        spans = _span_columns(
            batch, chunk_idx, starts - offsets[chunk_idx], ends - offsets[chunk_idx]
        )
        anchor_counts = np.diff(run_starts, append=len(change_points)).astype(np.int32)
        yield pa.record_batch(
            spans | {"anchor": anchors[run_starts], "uses": anchor_counts}
        )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = mix64(
        mask_leading_bytes(
            uint64_windows(data)[: len(data) - min(length, 8) + 1], length
        )
    )
    for shift in _doubling_shifts(8, length):
        hashes = hashes[:-shift] * HASH_MULTIPLIER ^ hashes[shift:]
    return hashes


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a window to ``target_width`` by repeated doubling. The last step may overlap."""
    while width < target_width:
        shift = min(width, target_width - width)
        yield shift
        width += shift


def _span_columns(
    batch: pa.RecordBatch, row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    key_columns = {name: batch[name].take(row_idx) for name in _CHUNK_KEY}
    return key_columns | {
        "first": starts.astype(np.int32),
        "end": ends.astype(np.int32),
    }


def _mark_repeated_windows(
    batches: Iterable[pa.RecordBatch], min_bytes: int, least_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows with null ``text``, and unresolved runs from salted buckets with their text."""
    for shard in _pack_shards(batches, least_bytes):
        index = build_index(*flatten_bytes(shard["text"]))
        is_duplicate = has_earlier_occurrence(index, min_bytes)
        region_starts = np.append(0, index.stops[:-1] + 1)
        window_ends = index.stops - min_bytes + 1
        is_run_start = run_start_mask(is_duplicate)
        is_run_start[region_starts] = is_run_start[window_ends] = True
        starts = np.flatnonzero(is_run_start)
        ends, region_idx = np.append(starts[1:], len(is_duplicate)), np.searchsorted(
            index.stops, starts
        )
        is_split = shard["is_split"].to_numpy(zero_copy_only=False)
        should_emit = (starts < window_ends[region_idx]) & (
            is_duplicate[starts] | is_split[region_idx]
        )
        starts, ends, region_idx = (
            starts[should_emit],
            ends[should_emit],
            region_idx[should_emit],
        )
        texts = [
            (
                None
                if is_duplicate[start]
                else index.text[start : end + min_bytes - 1].tobytes()
            )
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]
        spans = _span_columns(
            shard,
            region_idx,
            starts - region_starts[region_idx],
            ends - region_starts[region_idx],
        )
        yield pa.record_batch(spans | {"text": pa.array(texts, pa.binary())})


def _pack_shards(
    batches: Iterable[pa.RecordBatch], least_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack whole sub-buckets into shards, with each shard's regions deduplicated and sorted in corpus order."""

    def sort_regions(regions: pa.RecordBatch) -> pa.RecordBatch:
        return regions.sort_by([(name, "ascending") for name in _CHUNK_KEY])

    pending: list[pa.RecordBatch] = []
    for batch in iter_text_chunks(batches):
        regions = pa.concat_batches([*pending, batch])
        regions = regions.filter(
            run_start_mask(*(regions[name].to_numpy() for name in _CHUNK_KEY))
        )
        bounds = np.append(
            np.flatnonzero(run_start_mask(regions["lane"].to_numpy())), len(regions)
        )
        shard_slices = slice_by_cost(
            np.diff(flatten_bytes(regions["text"])[1][bounds]), least_bytes
        )
        shards = [
            regions[bounds[shard_slice.start] : bounds[shard_slice.stop]]
            for shard_slice in shard_slices
        ]
        yield from map(sort_regions, shards[:-1])
        pending = shards[-1:]
    yield from map(sort_regions, pending)


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    def remove_from_text(text: bytes, spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in spans)]
        stops = [*(span["first"] for span in spans), len(text)]
        return b"".join(
            text[start:stop] for start, stop in zip(starts, stops, strict=True)
        )

    for texts, spans in batches:
        for text_slice in iter_text_slices(texts):
            yield pa.array(
                map(
                    remove_from_text,
                    texts[text_slice].to_pylist(),
                    spans[text_slice].to_pylist(),
                ),
                pa.binary(),
            )
