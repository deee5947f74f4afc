"""Exact and fuzzy line deduplication across a corpus, using only built-in Spark functions.

Each line is normalised to lower-case words without ASCII punctuation and hashed with SimHash
(Charikar, 2002). The hash is split into blocks: by the pigeonhole principle, hashes whose Hamming distance
is below the block count share at least one block. This finds the closest lines cheaply, but a single changed word
already flips more bits than that. Remaining candidates come from the LSH bands in ``line_anchors``, whose count
depends on the similarity threshold. Two lines *match* if they share a block, or collide in a band other than by
chance, and their edit similarity meets the threshold. The first occurrence in each connected component is kept.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product, starmap
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.llm.documents import (
    KEY,
    pack_rows,
    let,
    as_generator,
    unpack_rows,
    row_text,
)
from stewardry.llm.line_anchors import (
    ANCHOR_COLUMNS,
    with_anchors,
    band_count,
    may_be_similar,
    sketch,
    with_buckets,
)
from stewardry.operators.graph import resolve_component_roots
from stewardry.operators.relational import skew_join, union_all
from stewardry.session import session_option, disable_auto_broadcast
from stewardry.sources.scratch import materialize, materialize_counting, workspace

# Each 64-bit sum packs seven 9-bit counters, so it counts the votes for seven SimHash bits at once.
_COUNTER_WIDTH = 9
_COUNTERS = 7
_COUNTER_ONES = sum(1 << _COUNTER_WIDTH * counter for counter in range(_COUNTERS))
_MAX_VOTES = (1 << _COUNTER_WIDTH) - 1

# Number of words whose votes are summed within a row before the aggregation.
_VOTE_CHUNK_WORDS = 7

# Matches a run without ASCII punctuation or control characters. Listing them individually makes the test one lookup.
_PHRASE_PATTERN = (
    "[^"
    + "".join(
        rf"\x{code:02x}"
        for code in range(128)
        if not chr(code).isalnum() and code != 32
    )
    + "]+"
)

# Up to this many characters, computing the edit distance is cheaper than bounding it. Does not affect results.
_SHORT_LINE_LENGTH = 256

# Characters per segment when a long line is split up and searched for in another line. Does not affect results.
_SEGMENT_LENGTH = 3

# Words compared per alignment step, and words searched ahead to realign after a mismatch.
_RUN_WORDS = 24
_LOOKAHEAD_WORDS = 256

# Maximum lines per bucket to compare pairwise, and the target lines per tile side. Neither affects results.
_LARGE_GROUP_SIZE = 16
_TILE_LINES = 256

# Number of bands per shuffle. Limits disk usage and does not affect results.
_BANDS_PER_BATCH = 8

# Maximum size of a band bucket whose sketches are compared pairwise. Pivots are faster for larger buckets.
_SMALL_BUCKET_SIZE = 8

# Pairs per comparison batch, raised to the line count if that is larger. This also only limits disk usage.
_PAIRS_AT_ONCE = 1 << 19

# A serial packs the line ID into its high bits and the n-gram size into this many low bits.
_SIZE_BITS = 5

# The JVM does not JIT-compile methods above this many bytes. This setting makes Spark generate smaller ones.
_HUGE_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit", "8000"

# Hashes rarely repeat, so Parquet would build a dictionary for each hash column only to discard it.
_DISABLE_DICTIONARY_CONF = "parquet.enable.dictionary", "false"


@dataclass(frozen=True)
class LineMatchConfig:
    """Settings that determine when two lines match.

    Attributes:
        min_similarity: Threshold for ``1 - edit distance / longer length``, computed on the normalised lines.
        blocks: Number of SimHash blocks. More blocks match more lines before the bands are searched.
        block_bits: Bits per block, a multiple of 7 up to 56. Keep it well above log2 of the number of lines.
    """

    min_similarity: float = 0.8
    blocks: int = 5
    block_bits: int = 28

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_similarity <= 1
            or self.blocks < 1
            or self.block_bits not in range(7, 57, 7)
        ):
            raise ValueError(
                "min_similarity must be in (0, 1], blocks positive, and block_bits 7, 14, ... or 56"
            )


def remove_repeated_lines(
    documents: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove duplicate lines from each document's ``text`` and add an ``n_removed_lines`` column.

    Lines are split on ``\\n``. The first occurrence by ``doc_id`` and position is kept. Lines without words
    are always kept, null text stays null, and a document that loses all its lines is kept with empty text.
    Duplicate rows are treated as one and all get the same result. Lines of any length are hashed and compared in full.
    """
    deduped = _deduplicate_lines(pack_rows(documents), match)
    return unpack_rows(
        deduped,
        text=F.col("rest"),
        n_removed_lines=F.zeroifnull(F.array_size("gone")).cast("bigint"),
    )


def drop_repeated_lines(
    documents: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate like ``remove_repeated_lines``, but add no column and drop documents that become blank."""
    deduped = _deduplicate_lines(pack_rows(documents), match)
    return unpack_rows(
        deduped.filter(F.col("gone").isNull() | F.col("rest").rlike(r"\S")),
        text=F.col("rest"),
    )


def _deduplicate_lines(rows: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return each ``row`` with its removed line numbers (``gone``, null if none) and remaining text (``rest``)."""
    with disable_auto_broadcast(rows.sparkSession), workspace(
        rows.sparkSession
    ) as keep:
        removed = keep(
            _find_duplicate_occurrences(rows, match)
            .select("place.*")
            .groupBy(*KEY)
            .agg(F.collect_set("line_no").alias("gone"))
        )

    def join_kept_lines(lines: Column) -> Column:
        kept_line_nos = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
        return F.array_join(
            F.transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = F.col("row.text").cast("string")
    new_text = F.when(F.col("gone").isNull(), text).otherwise(
        let(F.split(text, "\n"), join_kept_lines)
    )
    return rows.join(_hint_hash_join(removed), KEY, "left").select(
        "row", "gone", as_generator(new_text).alias("rest")
    )


def _find_duplicate_occurrences(rows: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the position (``place``) of every occurrence except the first in its connected component.

    Intermediate steps use a numeric ``line`` ID, which is far cheaper to sort, join and aggregate than a position.
    """
    spark = rows.sparkSession
    min_similarity = match.min_similarity
    position = F.col("place")
    hash_cols = ["fingerprint", *(f"block_{i}" for i in range(match.blocks))]
    with workspace(spark) as keep:
        occurrences = _compute_simhashes(
            rows, match.blocks, match.block_bits // _COUNTERS
        )
        lines = occurrences.groupBy(*hash_cols).agg(
            F.min(position).alias("first"), F.count("*").alias("uses")
        )
        lines = materialize(lines.withColumn("line", F.monotonically_increasing_id()))
        repeated = _hint_hash_join(lines.filter(F.col("uses") > 1))
        exact_dups = keep(
            occurrences.join(repeated, hash_cols)
            .filter(position != F.col("first"))
            .select(position)
        )
        positions = keep(lines.select("line", F.col("first").alias("place")))
        block_candidates = keep(_simhash_candidates(lines, hash_cols[1:]))
    with workspace(spark) as keep:
        roots, cross_edges = map(
            keep,
            _build_similarity_edges(
                block_candidates, [], positions, rows, min_similarity
            ),
        )
    if band_count(min_similarity):
        with workspace(spark) as keep:
            candidates = _band_candidates(positions, roots, rows, min_similarity)
            roots, cross_edges = map(
                keep,
                _build_similarity_edges(
                    candidates, [roots, cross_edges], positions, rows, min_similarity
                ),
            )

    if not cross_edges.isEmpty():
        roots = resolve_component_roots(union_all(roots, cross_edges))
    members = materialize(
        positions.join(_hint_hash_join(_component_membership(roots)), "line")
    )
    first_positions = members.groupBy("family").agg(F.min(position).alias("first"))
    return exact_dups.union(
        skew_join(members, first_positions, ["family"])
        .filter(position != F.col("first"))
        .select(position)
    )


def _component_membership(roots: DataFrame) -> DataFrame:
    """Map each connected ``line``, including the roots themselves, to its component root (``family``)."""
    return (
        roots.select("name", "root")
        .union(roots.select("root", "root").distinct())
        .toDF("line", "family")
    )


def _hint_hash_join(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on a much smaller side with one row per key, to avoid sorting the other side."""
    return lookup.hint("shuffle_hash")


def _tokenize_line(line: Column) -> Column:
    phrases = F.regexp_extract_all(F.lower(line), F.lit(_PHRASE_PATTERN), 0)
    return F.array_remove(F.split(F.array_join(phrases, " "), " "), "")


def _compute_simhashes(rows: DataFrame, blocks: int, sums_per_block: int) -> DataFrame:
    """Compute the position (``place``), ``fingerprint`` and SimHash blocks of each line that contains words.

    Lines that would overflow a counter are counted in partial sums, which are merged before the majority vote.
    """
    lines = rows.select(
        *KEY, F.posexplode_outer(F.split(row_text(), "\n")).alias("line_no", "line")
    )
    hashed = lines.select(
        *KEY,
        "line_no",
        F.transform(_tokenize_line(F.col("line")), lambda w: F.xxhash64(w)).alias(
            "words"
        ),
    )
    distinct = hashed.select(
        *KEY,
        "line_no",
        F.xxhash64("words").alias("fingerprint"),
        F.array_distinct("words").alias("voters"),
    )
    line_key = [*KEY, "line_no", "fingerprint"]
    last_chunk = F.expr(f"(size(voters) - 1) div {_VOTE_CHUNK_WORDS}").alias("last")
    chunk_ids = F.explode_outer(
        F.when(F.size("voters") > 0, F.sequence(F.lit(0), last_chunk))
    ).alias("ballot")
    chunks = distinct.select(*line_key, "voters", last_chunk, chunk_ids).filter(
        F.col("ballot").isNotNull()
    )
    partial_id = F.expr(
        f"ballot * (last div {_MAX_VOTES // _VOTE_CHUNK_WORDS} + 1) div (last + 1)"
    ).alias("stretch")
    chunk_start = (F.col("ballot") * _VOTE_CHUNK_WORDS).cast("int")

    def hash_word(seed: int, offset: int) -> Column:
        word = F.get("voters", chunk_start + offset)
        return (
            F.when(word.isNull(), 0)
            .otherwise(F.xxhash64(F.lit(seed), word))
            .alias(f"bits_{seed}_{offset}")
        )

    def sum_votes(sum_index: int) -> Column:
        seed, shift = divmod(sum_index, _COUNTER_WIDTH)
        shifted = (
            F.shiftrightunsigned(f"bits_{seed}_{offset}", shift)
            for offset in range(_VOTE_CHUNK_WORDS)
        )
        return F.sum(reduce(add, (word.bitwiseAND(_COUNTER_ONES) for word in shifted)))

    def get_majority_bits(sum_index: int) -> Column:
        """Bias each counter so that a majority carries into its top bit, then shift that to its lowest bit."""
        top_bit = _COUNTER_WIDTH - 1
        bias = ((1 << top_bit) - 1 - F.shiftright(F.sum("turnout"), 1)) * _COUNTER_ONES
        return F.shiftrightunsigned(sum_votes(sum_index) + bias, top_bit).bitwiseAND(
            _COUNTER_ONES
        )

    def build_block(index: int) -> Column:
        parts = (
            F.shiftleft(get_majority_bits(index * sums_per_block + part), part)
            for part in range(sums_per_block)
        )
        return reduce(add, parts).alias(f"block_{index}")

    seeds = range((blocks * sums_per_block - 1) // _COUNTER_WIDTH + 1)
    word_count = F.least(
        F.size("voters") - chunk_start, F.lit(_VOTE_CHUNK_WORDS)
    ).alias("turnout")
    is_long = (F.size("voters") > _MAX_VOTES).alias("is_long")
    chunks = chunks.select(
        *line_key,
        partial_id,
        is_long,
        word_count,
        *starmap(hash_word, product(seeds, range(_VOTE_CHUNK_WORDS))),
    )
    sums = F.when(
        F.col("is_long"), F.array(*map(sum_votes, range(blocks * sums_per_block)))
    ).alias("sums")
    counted = chunks.groupBy(*line_key, "stretch", "is_long").agg(
        *map(build_block, range(blocks)), sums, F.sum("turnout").alias("turnout")
    )
    counted = materialize(
        counted.withColumn("place", _place()).drop(*KEY, "line_no", "stretch")
    )
    short_lines = counted.filter(~F.col("is_long")).drop("is_long", "sums", "turnout")
    return union_all(
        short_lines,
        materialize(
            _merge_partial_simhashes(counted.filter("is_long"), blocks, sums_per_block)
        ),
    )


def _merge_partial_simhashes(
    partials: DataFrame, blocks: int, sums_per_block: int
) -> DataFrame:
    """Merge each line's partial ``sums`` into SimHash blocks, widening every counter to 64 bits."""
    line_key = ["place", "fingerprint"]
    sum_index = F.col("number")

    def get_majority_bit(shift: int) -> Column:
        votes = F.sum(F.shiftrightunsigned("sum", shift).bitwiseAND(_MAX_VOTES))
        return F.shiftleft((2 * votes > F.sum("turnout")).cast("bigint"), shift)

    def build_block(index: int) -> Column:
        part = F.call_function(
            "shiftleft", F.col("majorities"), sum_index % sums_per_block
        )
        return F.bit_or(
            F.when(F.floor(sum_index / sums_per_block) == index, part)
        ).alias(f"block_{index}")

    sums = partials.select(
        *line_key, "turnout", F.posexplode("sums").alias("number", "sum")
    )
    majority_bits = reduce(
        add,
        (get_majority_bit(_COUNTER_WIDTH * counter) for counter in range(_COUNTERS)),
    )
    merged = sums.groupBy(*line_key, "number").agg(majority_bits.alias("majorities"))
    return merged.groupBy(*line_key).agg(*map(build_block, range(blocks)))


def _simhash_candidates(lines: DataFrame, blocks: list[str]) -> DataFrame:
    """Return each ``line`` and ``bucket`` where two or more lines share a SimHash block, with a null ``other``."""
    buckets = F.array(*(F.xxhash64(F.lit(i), name) for i, name in enumerate(blocks)))
    entries = lines.select("line", F.explode(buckets).alias("bucket"))
    shared = materialize(
        entries.groupBy("bucket").count().filter(F.col("count") > 1).select("bucket")
    )
    return entries.join(_hint_hash_join(shared), "bucket", "left_semi").withColumn(
        "other", F.lit(None).cast("bigint")
    )


def _band_candidates(
    positions: DataFrame, roots: DataFrame, rows: DataFrame, min_similarity: float
) -> DataFrame:
    """Return LSH candidates: ``(line, bucket)`` for large buckets, plausible ``(line, other)`` pairs for small ones.

    Each band shuffles a line once, as a serial number. Only the few already connected lines also carry a ``family``.
    """
    spark = rows.sparkSession
    bands = range(band_count(min_similarity))
    texts = _normalised_texts(
        positions.join(_hint_hash_join(_component_membership(roots)), "line", "left"),
        rows,
    )
    serial = (
        F.shiftleft("line", _SIZE_BITS).bitwiseOR(F.col("gram_size")).alias("serial")
    )
    with workspace(spark) as keep:
        with workspace(spark) as keep_inner, session_option(
            spark, *_DISABLE_DICTIONARY_CONF
        ):
            anchors = with_anchors(texts, min_similarity).select(
                serial, "family", "length", "gram_size", *ANCHOR_COLUMNS
            )
            with session_option(spark, "spark.sql.parquet.compression.codec", "zstd"):
                anchors, line_count = materialize_counting(anchors)
            batches = (
                bands[start : start + _BANDS_PER_BATCH]
                for start in bands[::_BANDS_PER_BATCH]
            )
            collisions = keep_inner(
                *(
                    _bucket_collisions(with_buckets(anchors, batch, min_similarity))
                    for batch in batches
                )
            )
            with session_option(spark, *_HUGE_METHOD_LIMIT_CONF):
                sketches = keep_inner(
                    anchors.select(
                        F.col("serial").alias("line"), "length", sketch().alias("own")
                    )
                )

        pairs = _filter_pairs_by_sketch(
            collisions.filter(F.col("other").isNotNull()),
            sketches,
            line_count,
            min_similarity,
        )
        candidates = union_all(collisions.filter(F.col("bucket").isNotNull()), pairs)
        return keep(
            candidates.withColumns(
                {side: F.shiftright(side, _SIZE_BITS) for side in ("line", "other")}
            )
        )


def _bucket_collisions(entries: DataFrame) -> DataFrame:
    """Return each ``line`` serial with its ``bucket`` if large, otherwise with each earlier ``other`` in the bucket.

    Lines in the same component are already connected. Nearly all buckets are singletons, so those are dropped first.
    """
    window = Window.partitionBy("bucket")
    size = F.col("size")
    serial = F.col("serial")
    component = F.col("family")
    shared = entries.select(
        serial, component, "bucket", F.count("*").over(window).alias("size")
    ).filter(size > 1)
    shared = shared.withColumn(
        "family", F.coalesce(component, F.shiftright(serial, _SIZE_BITS))
    )

    is_large = size > _SMALL_BUCKET_SIZE
    is_mixed = F.min(component).over(window) != F.max(component).over(window)
    others = F.collect_list(
        F.when(~is_large, F.struct(serial.alias("other"), component.alias("rival")))
    ).over(window)
    mixed = shared.withColumns({"is_mixed": is_mixed, "others": others}).filter(
        "is_mixed"
    )
    is_new_pair = (serial > F.col("other")) & (component != F.col("rival"))
    collisions = mixed.select("*", F.inline_outer("others")).filter(
        is_large | is_new_pair
    )
    return collisions.select(
        serial.alias("line"), F.when(is_large, F.col("bucket")).alias("bucket"), "other"
    )


def _filter_pairs_by_sketch(
    pairs: DataFrame, sketches: DataFrame, line_count: int, min_similarity: float
) -> DataFrame:
    """Deduplicate candidate pairs and drop those whose lengths or sketches indicate a chance collision."""
    other_sketches = sketches.toDF("other", "other_length", "facing")
    is_plausible = _has_similar_length(min_similarity) & may_be_similar(
        "own", "facing", min_similarity
    )

    def filter_batch(batch: DataFrame, batch_sketches: DataFrame) -> DataFrame:
        joined = batch.join(batch_sketches.hint("merge"), "line").join(
            other_sketches.hint("merge"), "other"
        )
        return joined.filter(is_plausible).select("line", "other")

    with session_option(pairs.sparkSession, *_HUGE_METHOD_LIMIT_CONF):
        return _compare_in_batches(pairs, sketches, line_count, filter_batch)


def _compare_in_batches(
    pairs: DataFrame,
    lines: DataFrame,
    line_count: int,
    compare: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``compare`` to each batch of distinct pairs and the lines on its ``line`` side, and union the results.

    Each pair shuffles a line's full payload. Batching keeps that shuffle from outgrowing the lines themselves.
    """
    distinct, pair_count = materialize_counting(
        pairs.select("line", "other").distinct()
    )
    if not pair_count:
        return compare(distinct.limit(0), lines)
    batch_count = math.ceil(pair_count / max(line_count, _PAIRS_AT_ONCE))
    filters = (
        F.pmod(F.xxhash64("line"), F.lit(batch_count)) == i for i in range(batch_count)
    )
    return union_all(
        *(
            materialize(compare(distinct.filter(in_batch), lines.filter(in_batch)))
            for in_batch in filters
        )
    )


def _place() -> Column:
    return F.struct(*KEY, "line_no")


def _normalised_texts(positions: DataFrame, rows: DataFrame) -> DataFrame:
    """Look up the document key and normalised ``text`` for each ``place``, passing the other columns through."""
    entry = F.struct("place.line_no", *positions.drop("place").columns)
    requested = positions.groupBy("place.doc_id", "place.variant").agg(
        F.collect_list(entry).alias("wanted")
    )

    def extract_lines(lines: Column) -> Column:
        def with_normalised_text(line: Column) -> Column:
            return line.withField(
                "text", F.array_join(_tokenize_line(lines[line["line_no"]]), " ")
            )

        return F.transform("wanted", with_normalised_text)

    joined = rows.join(_hint_hash_join(requested), KEY)
    return joined.select(
        *KEY, F.inline_outer(let(F.split(row_text(), "\n"), extract_lines))
    ).drop("line_no")


def _build_similarity_edges(
    candidates: DataFrame,
    known_edges: list[DataFrame],
    positions: DataFrame,
    rows: DataFrame,
    min_similarity: float,
) -> tuple[DataFrame, DataFrame]:
    """Return component roots and cross-component edges that together connect all matching lines.

    Both map a ``name`` to a smaller ``root``. A candidate is a ``line`` with either an ``other``, which it is
    compared with directly, or a ``bucket``.

    Each line in a bucket is compared with a pivot, the bucket's smallest line ID. Matching lines are connected
    through the pivot. Unmatched lines are compared with the matched lines within range, and with each other.
    A large group of unmatched lines gets its own pivot instead, chosen by hash so that it is likely to belong
    to a large component if there is one. This repeats while each round resolves at least 10% of those lines.

    The roots describe the components formed by pivot matches and ``known_edges``. Any other pair is compared only
    if it spans two components, since an extra edge within a component changes nothing.
    """
    requested = positions.join(
        _hint_hash_join(_distinct_candidate_lines(candidates)), "line", "left_semi"
    )
    texts, text_count = materialize_counting(
        _normalised_texts(requested, rows).select("line", "text")
    )
    line, other = F.col("line"), F.col("other")
    entries = candidates.filter(other.isNull()).drop("other")
    pairs = candidates.filter(other.isNotNull())
    is_unmatched = ~F.col("similar")
    is_large_group = F.col("strays") > _LARGE_GROUP_SIZE
    match_counts = F.count_if("similar").alias("matching"), F.count_if(
        is_unmatched
    ).alias("strays")
    results = []
    mixed_buckets = []
    unmatched_parts = []
    pivot = F.min(line)
    prev_pending_count = math.inf
    while True:
        pivots = entries.groupBy("bucket").agg(pivot.alias("other"))
        pivot_pairs = materialize(
            skew_join(entries, pivots, ["bucket"]).filter(line != other)
        )
        results.append(_judged(pivot_pairs, texts, text_count, min_similarity))
        compared = pivot_pairs.join(results[-1], ["line", "other"])
        mixed = (
            compared.groupBy("bucket").agg(*match_counts).filter(F.col("strays") > 0)
        )
        unresolved, pending_count = materialize_counting(
            skew_join(compared, mixed, ["bucket"]), is_unmatched & is_large_group
        )
        mixed_buckets.append(unresolved)

        unmatched = unresolved.filter(is_unmatched)
        should_continue = 0 < pending_count <= 0.9 * prev_pending_count
        unmatched_parts.append(
            unmatched.filter(~is_large_group) if should_continue else unmatched
        )
        if not should_continue:
            break
        entries = unmatched.filter(is_large_group).select(
            F.xxhash64("bucket").alias("bucket"), line
        )
        pivot = F.min_by(line, F.xxhash64(line))
        prev_pending_count = pending_count

    with workspace(rows.sparkSession) as keep:
        roots = keep(
            resolve_component_roots(
                union_all(*known_edges, *map(_confirmed_edges, results))
            ).select("name", "root")
        )
    unresolved = union_all(*mixed_buckets)
    unmatched = union_all(*unmatched_parts)
    disconnected, disconnected_count = materialize_counting(
        _filter_cross_component_pairs(unresolved.filter(is_unmatched), roots)
    )
    if disconnected_count:
        in_range = _prune_by_pivot_distance(
            disconnected, texts, text_count, min_similarity
        )
        unmatched_pairs = _pair_unmatched_lines(unmatched, unmatched, "strays").filter(
            line > other
        )
        extra_pairs = _pair_unmatched_lines(
            in_range, unresolved.filter("similar"), "matching"
        ).union(unmatched_pairs)
        pairs = union_all(
            pairs, extra_pairs.filter(_has_similar_length(min_similarity))
        )
    cross_pairs = _filter_cross_component_pairs(
        pairs.select(line, other).distinct(), roots
    )
    return roots, _confirmed_edges(
        _judged(cross_pairs, texts, text_count, min_similarity)
    )


def _confirmed_edges(verdicts: DataFrame) -> DataFrame:
    """Convert similar pairs to edges from a ``name`` to a smaller ``root``."""
    matches = verdicts.filter("similar")
    return matches.select(
        F.greatest("line", "other").alias("name"),
        F.least("line", "other").alias("root"),
    )


def _filter_cross_component_pairs(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Keep the rows whose ``line`` and ``other`` belong to different components."""
    for side in ("line", "other"):
        pairs = skew_join(pairs, roots.toDF(side, f"{side}_root"), [side], "left")
    is_cross_component = F.coalesce("line_root", "line") != F.coalesce(
        "other_root", "other"
    )
    return pairs.filter(is_cross_component).drop("line_root", "other_root")


def _distinct_candidate_lines(candidates: DataFrame) -> DataFrame:
    return (
        candidates.select(F.explode(F.array("line", "other")).alias("line"))
        .dropna()
        .distinct()
    )


def _judged(
    pairs: DataFrame, texts: DataFrame, text_count: int, min_similarity: float
) -> DataFrame:
    """Compare each distinct ``(line, other)`` pair, adding a ``similar`` flag and the text ``length`` of ``line``."""
    similar = _is_similar(F.col("text"), F.col("rival"), min_similarity).alias(
        "similar"
    )

    def compare_batch(batch: DataFrame, batch_texts: DataFrame) -> DataFrame:
        joined = batch.join(batch_texts, "line").join(
            texts.toDF("other", "rival").hint("merge"), "other"
        )
        return joined.select("line", "other", similar, F.length("text").alias("length"))

    return _compare_in_batches(pairs, texts, text_count, compare_batch)


def _prune_by_pivot_distance(
    unmatched: DataFrame, texts: DataFrame, text_count: int, min_similarity: float
) -> DataFrame:
    """Drop unmatched lines that are too far from a large group's pivot to match any line that matches the pivot.

    A line that matches both is at most 1 / ``min_similarity`` times as long as either. That bounds both edit
    distances and, by the triangle inequality, the distance between the unmatched line and the pivot.
    """
    two_hop_similarity = max(1 - 2 * (1 - min_similarity) / min_similarity, 0)
    has_many_matches = F.col("matching") > _LARGE_GROUP_SIZE
    compared = _judged(
        unmatched.filter(has_many_matches), texts, text_count, two_hop_similarity
    )
    return unmatched.join(
        compared.filter(~F.col("similar")), ["line", "other"], "left_anti"
    )


def _pair_unmatched_lines(
    unmatched: DataFrame, others: DataFrame, other_count_col: str
) -> DataFrame:
    """Pair each unmatched ``line`` with each ``other`` in its bucket, in bounded tiles that spread across tasks."""

    def assign_tiles(
        lines: DataFrame,
        axis: str,
        count_col: str,
        cross_axis: str,
        cross_count_col: str,
    ) -> DataFrame:
        tile = F.pmod(F.xxhash64("line"), F.ceil(F.col(count_col) / _TILE_LINES)).alias(
            axis
        )
        cross_tiles = F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(cross_count_col) / _TILE_LINES) - 1)
        ).alias(cross_axis)
        return lines.filter(F.col(cross_count_col) > 0).select(
            "bucket", "line", "length", tile, cross_tiles
        )

    left = assign_tiles(unmatched, "down", "strays", "across", other_count_col)
    right = assign_tiles(others, "across", other_count_col, "down", "strays")
    right = right.withColumnsRenamed({"line": "other", "length": "other_length"}).hint(
        "merge"
    )
    return left.join(right, ["bucket", "down", "across"]).select(
        "line", "other", "length", "other_length"
    )


def _allowed_edits(
    length: Column, other_length: Column, min_similarity: float
) -> Column:
    return F.floor(F.greatest(length, other_length) * (1 - min_similarity) + 1e-9).cast(
        "int"
    )


def _has_similar_length(min_similarity: float) -> Column:
    """Check whether ``length`` and ``other_length`` differ by at most the allowed number of edits."""
    length = F.col("length")
    other_length = F.col("other_length")
    return F.abs(length - other_length) <= _allowed_edits(
        length, other_length, min_similarity
    )


def _is_similar(text: Column, other: Column, min_similarity: float) -> Column:
    """Check edit similarity, trying linear-time bounds first on long lines because Levenshtein is quadratic."""

    def check_distance(lengths: Column, max_edits: Column) -> Column:
        def is_within_limit(pair: Column) -> Column:
            distance = let(
                _strip_common_affixes(pair),
                lambda stripped: F.call_function(
                    "levenshtein", *_unpack_pair(stripped), max_edits
                ),
            )
            return (_edits_word_by_word(pair, max_edits) <= max_edits) | (distance >= 0)

        word_lists = F.array(F.split(text, " "), F.split(other, " "))
        short_check = F.when(
            F.array_max(lengths) <= _SHORT_LINE_LENGTH,
            F.call_function("levenshtein", text, other, max_edits) >= 0,
        )
        long_check = (
            _edit_distance_lower_bound(text, other, max_edits) <= max_edits
        ) & let(word_lists, is_within_limit)
        return (F.abs(lengths[0] - lengths[1]) <= max_edits) & short_check.otherwise(
            long_check
        )

    def check_similarity(lengths: Column) -> Column:
        return let(
            _allowed_edits(*_unpack_pair(lengths), min_similarity),
            lambda max_edits: check_distance(lengths, max_edits),
        )

    return let(F.array(F.length(text), F.length(other)), check_similarity)


def _unpack_pair(pair: Column) -> tuple[Column, Column]:
    return pair[0], pair[1]


def _edit_distance_lower_bound(text: Column, other: Column, limit: Column) -> Column:
    """Count the segments of ``text`` not found nearby in ``other``. If ``limit`` edits suffice, each needs one edit.

    Shifting a segment and then realigning the ends of the texts costs one edit per character, so an unchanged
    segment has at most ``limit + 1`` possible positions. All non-ASCII characters map to one placeholder, which can
    only lower the count and lets the texts be sliced at any offset without scanning from the start.
    """

    def count_missing(left: Column, right: Column, lookback: Column) -> Column:
        def is_missing(start: Column) -> Column:
            nearby = F.substring(
                right, F.greatest(start - lookback, F.lit(1)), limit + _SEGMENT_LENGTH
            ).cast("string")
            return ~nearby.contains(
                F.substring(left, start, _SEGMENT_LENGTH).cast("string")
            )

        return F.size(
            F.filter(
                F.sequence(F.lit(1), F.length(left) + 1, F.lit(_SEGMENT_LENGTH)),
                is_missing,
            )
        )

    def compute_bound(pair: Column) -> Column:
        left, right = _unpack_pair(pair)
        return let(
            F.shiftright(limit + F.length(left) - F.length(right), 1),
            lambda lookback: count_missing(left, right, lookback),
        )

    return let(
        F.array(
            *(
                F.regexp_replace(col, r"[^\x00-\x7f]", "?").cast("binary")
                for col in (text, other)
            )
        ),
        compute_bound,
    )


def _strip_common_affixes(pair: Column) -> Column:
    """Convert two word lists to strings without their common prefix and suffix, which add no edits."""

    def strip_prefix_and_reverse(lists: Column) -> Column:
        first_diff = F.greatest(
            F.array_position(
                F.zip_with(*_unpack_pair(lists), lambda a, b: a.eqNullSafe(b)), False
            ),
            F.lit(1),
        )
        return let(
            first_diff.cast("int"),
            lambda start: F.transform(
                lists, lambda ws: F.reverse(F.slice(ws, start, F.size(ws)))
            ),
        )

    stripped = let(strip_prefix_and_reverse(pair), strip_prefix_and_reverse)
    return F.transform(stripped, lambda words: F.concat_ws(" ", words, F.lit("")))


def _edits_word_by_word(pair: Column, limit: Column) -> Column:
    """Count the characters changed by a greedy alignment of two word lists, stopping once ``limit`` is exceeded.

    Each step skips a run of equal words and resolves the mismatch after it: the side that finds the other's word
    sooner in its lookahead deletes its current word. On a tie, or if the next words are equal, it is a substitution.
    The state holds both positions and the running edit count. Any words left unaligned count as changed.
    """

    def peek(state: Column, side: int, count: Column | int) -> Column:
        return F.slice(pair[side], state[side] + 1, count)

    def skip_equal_words(state: Column) -> Column:
        matches = F.zip_with(
            peek(state, 0, _RUN_WORDS),
            peek(state, 1, _RUN_WORDS),
            lambda a, b: a.eqNullSafe(b),
        )
        run_length = _index_or_limit(_RUN_WORDS, matches, F.lit(False))
        return let(
            run_length,
            lambda count: F.array(state[0] + count, state[1] + count, state[2]),
        )

    def resolve_mismatch(state: Column) -> Column:
        current_words, next_words = (
            [F.get(pair[side], state[side] + step) for side in (0, 1)]
            for step in (0, 1)
        )

        def distance(side: int) -> Column:
            return _index_or_limit(
                _LOOKAHEAD_WORDS,
                peek(state, side, _LOOKAHEAD_WORDS),
                current_words[1 - side],
            )

        def apply_edit(distance_diff: Column) -> Column:
            drops = [distance_diff <= 0, distance_diff >= 0]
            lengths = (
                F.when(drop, F.length(word) + 1)
                for drop, word in zip(drops, current_words, strict=True)
            )
            positions = (
                state[side] + drop.cast("int") for side, drop in enumerate(drops)
            )
            return F.array(*positions, state[2] + F.greatest(*lengths))

        next_state = let(
            F.when(next_words[0] == next_words[1], 0).otherwise(
                distance(0) - distance(1)
            ),
            apply_edit,
        )
        return F.when(current_words[0].eqNullSafe(current_words[1]), state).otherwise(
            next_state
        )

    def advance(state: Column, _: Column) -> Column:
        is_done = (
            (state[0] >= F.size(pair[0]))
            | (state[1] >= F.size(pair[1]))
            | (state[2] > limit)
        )
        return F.when(is_done, state).otherwise(
            let(skip_equal_words(state), resolve_mismatch)
        )

    def sum_edits(state: Column) -> Column:
        remaining = F.concat(
            *(peek(state, side, F.size(pair[side])) for side in (0, 1))
        )
        return F.aggregate(
            remaining, state[2], lambda edits, word: edits + F.length(word) + 1
        )

    return F.aggregate(pair[0], F.lit([0, 0, 0]), advance, sum_edits)


def _index_or_limit(limit: int, items: Column, item: Column) -> Column:
    """Return the zero-based index of ``item`` among at most ``limit`` items, or ``limit`` if it is not found."""
    return F.pmod(
        F.zeroifnull(F.array_position(items, item)) - 1, F.lit(limit + 1)
    ).cast("int")
