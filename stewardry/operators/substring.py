"""An exact substring join ("text contains needle") that avoids a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.operators.relational import skew_join
from stewardry.sources.scratch import materialize

_ANCHOR_WIDTHS = (8, 4, 2, 1, 0)


def aggregate_containing(
    needles: DataFrame,
    texts: DataFrame,
    *aggregates: Column,
    scope: Sequence[str] = (),
    per: Sequence[str] = ()
) -> DataFrame:
    """For each distinct ``needle``, aggregate the rows of ``texts`` whose ``text`` contains it.

    Matching is literal, each text counts once per needle, and unmatched needles produce no row.
    ``scope`` lists additional join keys on which a needle and a text must match. ``per`` lists
    additional columns of ``texts`` to group by.

    Needles are indexed by a short suffix, the *anchor*, and the index stores only the needle lengths per
    anchor. Wherever an anchor occurs in a text, the substrings of those lengths ending there are extracted,
    aggregated and equi-joined to the needles. The cost per text therefore depends only on its length,
    regardless of how many needles share an anchor or how many texts contain a needle.
    """
    needles = materialize(needles.select(*scope, "needle").distinct())
    length = F.length("needle")
    anchor_width = F.coalesce(
        *(F.when(length >= width, width) for width in _ANCHOR_WIDTHS)
    )
    anchored_needles = needles.withColumn("_anchor", F.right("needle", anchor_width))
    anchor_index = anchored_needles.groupBy(*scope, "_anchor").agg(
        F.collect_set(length).alias("_lengths")
    )

    start = F.col("_end") - F.col("_length") + 1
    substrings = (
        skew_join(
            _extract_candidate_anchors(texts, anchored_needles),
            anchor_index,
            [*scope, "_anchor"],
        )
        .withColumn("_length", F.explode("_lengths"))
        .filter(start >= 1)
        .withColumn("needle", F.substr("text", start, "_length"))
    )
    first_occurrences = substrings.filter(F.position("needle", "text") == start)
    aggregated = first_occurrences.groupBy(*scope, "needle", *per).agg(*aggregates)
    return aggregated.join(needles, [*scope, "needle"], "left_semi")


def _extract_candidate_anchors(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Extract every substring whose width and last character occur among the anchors, with its ``_end`` position."""
    # Both sets stay small at any data volume: there are five widths and a bounded number of distinct characters.
    widths = anchors.agg(F.collect_set(F.length("_anchor"))).scalar()
    last_chars = anchors.agg(
        F.concat_ws("", F.collect_set(F.right("_anchor", F.lit(1))))
    ).scalar()
    end, width = F.col("_end"), F.col("_width")
    return (
        texts.withColumn("_end", F.explode(F.sequence(F.lit(0), F.length("text"))))
        .filter((end == 0) | last_chars.contains(F.substr("text", end, F.lit(1))))
        .withColumn("_widths", widths)
        .withColumn("_width", F.explode("_widths"))
        .filter(F.when(width == 0, end == 0).otherwise(end >= width))
        .withColumn("_anchor", F.substr("text", end - width + 1, width))
    )
