"""Format chosen/rejected conversation pairs for preference training."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.sources.scratch import materialize

SIDES = ("chosen", "rejected")

_LAST_TURN = (1 << 63) - 1


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template that renders each turn as ``{opening}{role}\\n{text}{closing}\\n``.

    Loss is computed on the text and closing marker of ``trained_role`` turns.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defused(self, text: Column) -> Column:
        """Replace each turn marker with a space so that the text cannot inject a turn boundary."""
        marker_pattern = "|".join(
            re.escape(marker) for marker in (self.opening, self.closing) if marker
        )
        return F.regexp_replace(text, marker_pattern, " ") if marker_pattern else text

    def header(self, message: Column) -> Column:
        """Return the opening marker, role and newline that precede a message's text."""
        return F.concat(F.lit(self.opening), message["role"], F.lit("\n"))

    def render(self, messages: Column) -> Column:
        """Render an array of messages as a single string."""
        suffix = F.lit(f"{self.closing}\n")
        return F.array_join(
            F.transform(
                messages,
                lambda message: F.concat(self.header(message), message["text"], suffix),
            ),
            "",
        )

    def loss_spans(self, messages: Column) -> Column:
        """Return the ``start`` to ``end`` character spans of the rendered messages that contribute to the loss."""

        def accumulate_spans(acc: Column, message: Column) -> Column:
            start = acc["at"] + F.length(self.header(message))
            end = start + F.length(message["text"]) + len(self.closing)
            extended_spans = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(
                message["role"] == self.trained_role, extended_spans
            ).otherwise(acc["spans"])
            return F.struct((end + 1).alias("at"), spans.alias("spans"))

        empty_spans = F.array().cast("array<struct<start: int, end: int>>")
        return F.aggregate(
            messages,
            F.struct(F.lit(0).alias("at"), empty_spans.alias("spans")),
            accumulate_spans,
        )["spans"]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Return the shared ``prompt`` and the ``chosen`` and ``rejected`` completions for each ``conv_id``.

    Both inputs have one row per message: ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. The prompt is the longest common prefix of messages, compared by role and text. It is rendered
    once and excluded from the loss. Each completion has a ``_loss_spans`` column and is masked outside those
    spans. The prompt and completions each have a turn count. ``is_trainable`` is true if both completions
    have loss spans.

    Conversations are chunked to bound row size: turns numbered below ``turns_per_row`` form ``part`` 0, and
    later turns go to subsequent parts. Concatenating a column in part order gives its full text.

    Null text becomes empty, a null role defaults to ``user``, a null turn sorts last, and rows with a null
    ``conv_id`` are dropped. Identical rows are deduplicated; other ties on turn are broken by role and text.
    Identical sides have empty completions. If one side is missing, its completion and the prompt are empty.
    """
    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(_LAST_TURN))
    message = F.struct(
        turn.alias("turn"),
        template.defused(F.coalesce("role", F.lit("user"))).alias("role"),
        template.defused(F.coalesce("text", F.lit(""))).alias("text"),
    )
    part = F.call_function("div", turn, F.lit(turns_per_row)).alias("part")
    chosen_messages, rejected_messages = (
        df.filter(F.col("conv_id").isNotNull()).select(
            "conv_id", part, message.alias(side)
        )
        for side, df in zip(SIDES, (chosen, rejected), strict=True)
    )
    grouped_by_part = chosen_messages.unionByName(
        rejected_messages, allowMissingColumns=True
    ).groupBy("conv_id", "part")
    parts = grouped_by_part.agg(
        *(F.sort_array(F.collect_set(side)).alias(side) for side in SIDES)
    )

    match_flags = F.zip_with(
        *SIDES,
        lambda left, right: left.dropFields("turn").eqNullSafe(
            right.dropFields("turn")
        ),
    )
    parts = parts.withColumn("fork", F.array_position(match_flags, False).cast("int"))
    divergences = parts.groupBy("conv_id").agg(
        F.min(F.when(F.col("fork") > 0, F.col("part"))).alias("fork_part"),
        F.max("part").alias("last_part"),
    )
    early_divergences = materialize(
        divergences.filter(F.col("fork_part") < F.col("last_part"))
    )
    prefix_length = F.when(F.col("part") > F.col("fork_part"), 0).when(
        F.col("fork") > 0, F.col("fork") - 1
    )
    parts = parts.join(early_divergences, "conv_id", "left").withColumn(
        "shared", prefix_length.otherwise(F.size("chosen"))
    )

    split_df = parts.select(
        "conv_id",
        "part",
        F.slice("chosen", 1, F.col("shared")).alias("prompt"),
        *(
            F.slice(side, F.col("shared") + 1, F.size(side)).alias(side)
            for side in SIDES
        ),
    )
    rendered_df = split_df.select(
        "conv_id",
        "part",
        *(template.render(F.col(name)).alias(name) for name in ("prompt", *SIDES)),
        *(
            template.loss_spans(F.col(side)).alias(f"{side}_loss_spans")
            for side in SIDES
        ),
        *(F.size(name).alias(f"n_{name}_turns") for name in ("prompt", *SIDES)),
    )
    return rendered_df.withColumn(
        "is_trainable", F.least(*(F.size(f"{side}_loss_spans") for side in SIDES)) > 0
    )
