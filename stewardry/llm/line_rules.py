"""Line-first cleaning by built-in functions: drop the lines that break a rule, then the documents that lost too much.

Everything is computed within each row, so nothing is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.llm.documents import pack_rows, let, unpack_rows, row_text, split_words

RULES = ("boilerplate", "navigation", "punctuation")

# Wording of legal notices, consent banners and placeholders, in lower case.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright ©",
    "copyright (c)",
    "licensed under",
    "spdx-license-identifier",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "lorem ipsum",
)

# Labels of links and buttons, in lower case.
NAVIGATION_PHRASES = (
    "skip to content",
    "back to top",
    "read more",
    "click here",
    "next page",
    "previous page",
    "sign in",
    "sign up",
    "log in",
    "share this",
    "add to cart",
)

_SYMBOLS = "#*$%&|<>"
_MENU_SEPARATORS = ("|", ">", "»", "›", "·", "•")
_SENTENCE_END = r"""(?:[.!?…:;]["'”’»)\]]*(?:\s|$)|[。！？।؟])"""


@dataclass(frozen=True)
class LineRules:
    """When a line fails, and when a document does.

    Attributes:
        boilerplate: A line of at most ``notice_words`` words fails if it holds one of these phrases.
        navigation: A line of at most ``label_words`` words fails if it holds one of these.
        separator_share: A line is a menu, and fails, if two or more of its words and this share of them are
            separators such as ``|``.
        marks_per_word: A line fails on punctuation if it has more symbols and doubled ``!`` or ``?`` per
            word than this, or if no sentence ends in it.
        loss_share: A document is rejected if the failed lines held more than this share of its characters.
    """

    boilerplate: Sequence[str] = BOILERPLATE_PHRASES
    notice_words: int = 40
    navigation: Sequence[str] = NAVIGATION_PHRASES
    label_words: int = 6
    separator_share: float = 0.2
    marks_per_word: float = 0.5
    loss_share: float = 0.4


def clean_lines(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents with ``clean_text``, ``n_{rule}_lines`` for each of ``RULES``, ``lost_share`` and ``kept``.

    Lines end at ``\\n``, and a line counts under the first rule that it breaks. Lines without a word stay
    and weigh nothing. A null, empty or blank text has lost nothing, but is not kept; null becomes empty.
    Each row is judged alone, so ids and repeats play no part.
    """

    def judge(line: Column) -> Column:
        def verdict(words: Column) -> Column:
            has_words = F.size(words) > 0
            fault = F.when(has_words, _first_failed_rule(line, words, rules))
            weight = F.when(has_words, F.length(line)).otherwise(0)
            return F.struct(
                line.alias("text"), fault.alias("fault"), weight.alias("weight")
            )

        return let(split_words(line), verdict)

    def weight(lines: Column) -> Column:
        return F.aggregate(
            lines["weight"], F.lit(0).cast("bigint"), lambda total, more: total + more
        )

    def outcome(lines: Column) -> Column:
        failed = F.filter(lines, lambda line: line["fault"].isNotNull())
        return F.struct(
            F.array_join(
                F.filter(lines, lambda line: line["fault"].isNull())["text"], "\n"
            ).alias("clean_text"),
            F.array_compact(lines["fault"]).alias("faults"),
            F.try_divide(weight(failed), weight(lines)).alias("lost"),
        )

    judged = _expand_record(
        documents, let(F.transform(F.split(row_text(), "\n"), judge), outcome)
    )
    return unpack_rows(
        judged,
        clean_text=F.col("clean_text"),
        **{
            f"n_{rule}_lines": _count_occurrences(F.col("faults"), rule).cast("bigint")
            for rule in RULES
        },
        lost_share=F.zeroifnull("lost"),
        kept=F.coalesce(F.col("lost") <= rules.loss_share, F.lit(False)),
    )


def with_word_statistics(
    documents: DataFrame, min_words: int = 50, repeat_percent: int = 50
) -> DataFrame:
    """The documents with counts over their whole texts, all 0 for a null text, and a verdict on them.

    The counts are ``n_words`` between ASCII white space, their ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier one) and ``n_repeat_words`` (words in a run of three that occurs
    twice or more). ``base_failed`` marks too few words, or too large a percentage of repeated ones.
    """
    text = row_text()

    def counts(words: Column) -> Column:
        worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(f"[{_SYMBOLS}]")),
            "n_dup_lines": let(
                worded_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_trigram_words(words),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in values.items())
        )

    counted = _expand_record(documents, let(split_words(text), counts))
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > repeat_percent * n_words
    )
    return unpack_rows(
        counted,
        **{name: F.col(name) for name in counted.columns[1:]},
        base_failed=failed,
    )


def _expand_record(documents: DataFrame, record: Column) -> DataFrame:
    """Each ``row`` beside the record's fields, which a generator computes only once."""
    return pack_rows(documents).select("row", F.inline_outer(F.array(record)))


def _count_occurrences(items: Column, item: str) -> Column:
    return F.size(items) - F.size(F.array_remove(items, item))


def _first_failed_rule(line: Column, words: Column, rules: LineRules) -> Column:
    def holds(phrases: Sequence[str]) -> Column:
        choices = "|".join(rf"\Q{phrase}\E" for phrase in phrases)
        return (
            F.lower(line).rlike(rf"(?<![a-z])(?:{choices})(?![a-z])")
            if phrases
            else F.lit(False)
        )

    count = F.size(words)
    separators = F.size(F.filter(words, lambda word: word.isin(*_MENU_SEPARATORS)))
    marks = F.regexp_count(line, F.lit(f"[{_SYMBOLS}]")) + F.regexp_count(
        line, F.lit("[!?][!?]")
    )
    return (
        F.when((count <= rules.notice_words) & holds(rules.boilerplate), "boilerplate")
        .when((count <= rules.label_words) & holds(rules.navigation), "navigation")
        .when(
            separators >= F.greatest(count * rules.separator_share, F.lit(2)),
            "navigation",
        )
        .when(
            (marks > count * rules.marks_per_word) | ~line.rlike(_SENTENCE_END),
            "punctuation",
        )
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Sorting the runs of three words puts equal ones side by side, in n log n steps for a text of any length."""

    def run(word: Column, place: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", word, words[place + 1], words[place + 2]).alias("run"),
            place.alias("place"),
        )

    def covered(runs: Column) -> Column:
        def is_repeated(entry: Column, rank: Column) -> Column:
            return (entry["run"] == F.get(runs, rank - 1)["run"]) | (
                entry["run"] == F.get(runs, rank + 1)["run"]
            )

        spans = F.transform(
            F.filter(runs, is_repeated)["place"],
            lambda place: F.array(place, place + 1, place + 2),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    leading = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return let(F.sort_array(F.transform(leading, run)), covered)
