"""Locality-sensitive hashing (LSH) of lines for edit similarity, using only built-in Spark functions.

An *anchor* is a line's lowest-ranked character n-gram under a random permutation (MinHash; Broder, 1997),
together with its relative position. A *band* is a small group of anchors. Lines share a band's bucket if those
anchors have the same n-grams, in the same order and at similar positions, and the lines have similar lengths.

Unrelated lines can collide by chance, and these false positives grow quadratically with corpus size. They share
few other anchors, so a *sketch* of one byte per anchor can filter them out without comparing the texts.
"""

import math
import random
from itertools import accumulate, chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.session import session_option

_ANCHOR_COUNT = 80
_ANCHORS_PER_BAND = 4

ANCHOR_COLUMNS = [f"anchor_{i}" for i in range(_ANCHOR_COUNT)]

# Number of anchors whose permutations are derived from a single n-gram hash.
_ANCHORS_PER_LANE = 20

# Number of n-grams reduced within each row before aggregation. Does not affect results.
_NGRAMS_PER_ROW = 16

# An anchor is packed into one integer: n-gram rank in the high bits, position (in 256ths of the line) in the low bits.
_POSITIONS = 256
_RANK_MASK = (1 << 31) - _POSITIONS

# Bytes used in each 64-bit sketch word. The eighth is left empty so that sums cannot overflow.
_SKETCH_BYTES = 7
_BYTE_ONES = sum(1 << 8 * byte for byte in range(_SKETCH_BYTES))

# Probability that a pair at the similarity threshold collides in none of the bands.
_BAND_MISS_RATE = 0.1

# Probability that such a pair collides in a band but is then rejected by the sketch filter.
_SKETCH_ERROR_RATE = 0.001


def with_anchors(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return one row per line and ``gram_size``, with the full ``length`` of ``text`` and one column per anchor.

    The other input columns identify the line. No shuffle is needed if the input is partitioned by a subset of them.

    Unrelated long lines share most short n-grams, so the n-gram size grows logarithmically with line length. Each
    line uses every size from its own to that of its longest possible match, so similar lines always share a size.

    Lanes are exploded into rows, leaving room in the generated code to compare many n-grams per anchor update.
    """

    def get_gram_size(length: Column) -> Column:
        return F.greatest(F.ceil(F.log2(length) / 2), F.lit(2)).cast("int")

    def build_gram_exprs(slot: int) -> list[str]:
        start = f"least(batch * {_NGRAMS_PER_ROW} + {slot}, last)"
        return [
            f"xxhash64(substring(units, 2 * {start} + 1, 2 * gram_size)) AS gram_{slot}",
            f"int(coalesce({start} * {_POSITIONS}L div (last + 1), 0)) AS at_{slot}",
        ]

    def build_rehash_expr(slot: int) -> str:
        return (
            f"int(shiftrightunsigned(xxhash64(gram_{slot}, lane), 33)) AS gram_{slot}"
        )

    def build_anchor_expr(multiplier: int) -> str:
        candidates = (
            f"gram_{slot} * {multiplier} & {_RANK_MASK} | at_{slot}" for slot in slots
        )
        return f"min(least({', '.join(candidates)}))"

    rng = random.Random(0)
    slots = range(_NGRAMS_PER_ROW)
    length = F.col("length")
    multipliers = [rng.getrandbits(31) | 1 for _ in range(_ANCHORS_PER_LANE)]
    group_columns = [*texts.drop("text").columns, "length", "gram_size"]
    gram_sizes = F.explode_outer(
        F.sequence(
            get_gram_size(length), get_gram_size(F.ceil(length / min_similarity))
        )
    )
    sized_df = texts.withColumn("length", F.length("text")).withColumn(
        "gram_size", gram_sizes
    )

    # Fixed-width UTF-16 code units allow slicing at any offset without scanning from the start.
    padded_df = sized_df.select(
        *group_columns,
        F.encode(F.concat(F.lit(" "), "text", F.lit(" ")), "UTF-16BE").alias("units"),
    )
    last_start = "greatest(shiftright(length(units), 1) - gram_size, 0)"
    batches = padded_df.selectExpr(
        "*",
        f"explode_outer(sequence(0, int({last_start} div {_NGRAMS_PER_ROW}))) AS batch",
    )

    # Disable ANSI mode: only the low bits of the products are used, so overflow is intentional.
    with session_option(texts.sparkSession, "spark.sql.ansi.enabled", "false"):
        grams = batches.withColumn("last", F.expr(last_start)).selectExpr(
            *group_columns, *chain.from_iterable(map(build_gram_exprs, slots))
        )
        lanes = grams.withColumn(
            "lane", F.explode(F.lit(list(range(_ANCHOR_COUNT // _ANCHORS_PER_LANE))))
        )
        lanes = lanes.selectExpr(
            *group_columns,
            "lane",
            *map(build_rehash_expr, slots),
            *(f"at_{slot}" for slot in slots),
        )
        lanes = lanes.groupBy(*group_columns, "lane").agg(
            F.expr(f"array({', '.join(map(build_anchor_expr, multipliers))})").alias(
                "anchors"
            )
        )
    sorted_lanes = F.sort_array(F.collect_list(F.struct("lane", "anchors")))
    signatures = lanes.groupBy(*group_columns).agg(
        F.flatten(sorted_lanes["anchors"]).alias("anchors")
    )
    return signatures.selectExpr(
        *group_columns,
        *(f"get(anchors, {i}) AS {name}" for i, name in enumerate(ANCHOR_COLUMNS)),
    )


def band_count(min_similarity: float) -> int:
    """Return the number of bands needed, assuming random edits preserve ``min_similarity ** 3`` of a pair's n-grams.

    Whole-word edits preserve more. Typos scattered across a long line preserve fewer and are missed more often.
    """
    return (
        math.ceil(
            -math.log(_BAND_MISS_RATE)
            / _anchor_match_probability(min_similarity) ** _ANCHORS_PER_BAND
        )
        if min_similarity < 1
        else 0
    )


def with_buckets(lines: DataFrame, bands: range, min_similarity: float) -> DataFrame:
    """Assign each ``with_anchors`` row one ``bucket`` per band. A lower similarity uses coarser bins.

    Bands are exploded into rows rather than written as separate expressions, so they share one short piece of
    generated code. Only the anchors these bands use are read, padded to a fixed count to keep that code identical.
    """
    position_bin_width = math.ceil(
        _POSITIONS * (1 - min_similarity) / min_similarity * 1.5
    )
    length_bin_width = -4 * math.log(min_similarity)

    band_rngs = {band: random.Random(band) for band in bands}
    band_anchors = {
        band: band_rngs[band].sample(ANCHOR_COLUMNS, _ANCHORS_PER_BAND)
        for band in bands
    }
    required_columns = list(
        dict.fromkeys(chain(*band_anchors.values(), ANCHOR_COLUMNS))
    )[: _ANCHORS_PER_BAND * len(bands)]
    selected_columns = [name for name in ANCHOR_COLUMNS if name in required_columns]

    def build_band_expr(band: int) -> str:
        rng = band_rngs[band]
        indices = enumerate(map(selected_columns.index, band_anchors[band]))
        fields = (
            f"{index} AS index_{n}, {rng.randrange(position_bin_width)} AS offset_{n}"
            for n, index in indices
        )
        return f"struct({band} AS band, {rng.random()}D AS length_offset, {', '.join(fields)})"

    slots = range(_ANCHORS_PER_BAND)
    positions = [f"(pick_{n} & {_POSITIONS - 1})" for n in slots]
    binned_anchors = [
        f"(pick_{n} & {_RANK_MASK} | ({positions[n]} + offset_{n}) div {position_bin_width})"
        for n in slots
    ]
    order_bits = [
        f"if({left} < {right}, 1L, 0L)" for left, right in combinations(positions, 2)
    ]
    hash_inputs = [
        *(_bit_pack_sql(binned_anchors[n : n + 2], 32) for n in slots[::2]),
        _bit_pack_sql(
            [_bit_pack_sql(order_bits, 1), "bigint(gram_size)", "bigint(band)"], 16
        ),
        "floor(scale + length_offset)",
    ]
    passthrough_columns = lines.drop(*ANCHOR_COLUMNS).columns
    scaled_df = lines.selectExpr(
        *passthrough_columns,
        f"array({', '.join(selected_columns)}) AS anchors",
        f"ln(length) / {length_bin_width}D AS scale",
    )
    banded_df = scaled_df.selectExpr(
        "*", f"inline(array({', '.join(map(build_band_expr, bands))}))"
    )
    band_anchors_df = banded_df.selectExpr(
        "*", *(f"get(anchors, index_{n}) AS pick_{n}" for n in slots)
    )
    return band_anchors_df.selectExpr(
        *passthrough_columns, f"xxhash64({', '.join(hash_inputs)}) AS bucket"
    )


def sketch() -> Column:
    """Pack the lowest rank byte of each anchor in a ``with_anchors`` row into an array of 64-bit words."""
    rank_bytes = [f"(shiftright({name}, 8) & 255L)" for name in ANCHOR_COLUMNS]
    packed_words = (
        _bit_pack_sql(rank_bytes[start : start + _SKETCH_BYTES], 8)
        for start in range(0, _ANCHOR_COUNT, _SKETCH_BYTES)
    )
    return F.expr(f"array({', '.join(packed_words)})")


def may_be_similar(
    left_column: str, right_column: str, min_similarity: float
) -> Column:
    """Check whether the sketches of two lines in the same bucket match closely enough to remain a candidate pair."""

    def build_mismatch_count_expr(word_index: int) -> str:
        xor_expr = (
            f"(get({left_column}, {word_index}) ^ get({right_column}, {word_index}))"
        )
        low_bits_mask = 127 * _BYTE_ONES
        return f"bit_count((({xor_expr} & {low_bits_mask}) + {low_bits_mask} | {xor_expr}) & {128 * _BYTE_ONES})"

    n_other_anchors = _ANCHOR_COUNT - _ANCHORS_PER_BAND
    p_match = _anchor_match_probability(min_similarity)
    binomial_cdf = accumulate(
        math.comb(n_other_anchors, n)
        * p_match**n
        * (1 - p_match) ** (n_other_anchors - n)
        for n in range(n_other_anchors + 1)
    )
    min_matches = sum(probability <= _SKETCH_ERROR_RATE for probability in binomial_cdf)
    return (
        F.expr(
            " + ".join(
                map(
                    build_mismatch_count_expr,
                    range(math.ceil(_ANCHOR_COUNT / _SKETCH_BYTES)),
                )
            )
        )
        <= n_other_anchors - min_matches
    )


def _bit_pack_sql(fields: list[str], bit_width: int) -> str:
    """Build a SQL expression that packs the fields into one integer, using ``bit_width`` bits for each."""
    return (
        "("
        + " | ".join(
            f"shiftleft({field}, {bit_width * i})" for i, field in enumerate(fields)
        )
        + ")"
    )


def _anchor_match_probability(min_similarity: float) -> float:
    """Return the probability that a given anchor matches for a pair at the similarity threshold."""
    preserved_fraction = min_similarity**3
    return preserved_fraction / (2 - preserved_fraction)
