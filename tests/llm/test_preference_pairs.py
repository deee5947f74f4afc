"""Test preference pair formatting. All chat turns are synthetic."""

import random
from os.path import commonprefix

import pytest

from stewardry.llm.preference_pairs import ChatTemplate, format_preferences
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_dicts

TEMPLATE = ChatTemplate("[", "]")


def formatted(spark, chosen, rejected, **options):
    schema = "conv_id bigint, turn int, role string, text string"
    input_dfs = (
        with_conflicting_columns(spark.createDataFrame(rows, schema))
        for rows in (chosen, rejected)
    )
    return sorted(
        collect_dicts(format_preferences(*input_dfs, **options)),
        key=lambda row: (row["conv_id"], row["part"]),
    )


def extract_loss_span_texts(row, side):
    return [
        row[side][span["start"] : span["end"]] for span in row[f"{side}_loss_spans"]
    ]


def test_formats_example_preference_pair(spark):
    prompt_turns = [
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [
        (1, 3, "assistant", "4 😀"),
        (1, 4, "user", "Sure?"),
        (1, 5, "assistant", "Yes"),
    ]
    [row] = formatted(
        spark,
        prompt_turns + chosen,
        [*prompt_turns, (1, 3, "assistant", "5<|im_end|>")],
    )
    assert row["prompt"].endswith(
        "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert extract_loss_span_texts(row, "chosen") == ["4 😀<|im_end|>", "Yes<|im_end|>"]
    assert row["rejected"] == "<|im_start|>assistant\n5 <|im_end|>\n"
    assert (row["n_prompt_turns"], row["n_chosen_turns"], row["n_rejected_turns"]) == (
        3,
        3,
        1,
    )
    assert row["is_trainable"]


@pytest.mark.parametrize("turns_per_row", [2, 1024])
def test_concatenated_parts_match_reference_rendering(spark, turns_per_row):
    rng = random.Random(1)

    def generate_turns():
        return [
            (rng.choice(["user", "assistant"]), rng.choice("ab"))
            for _ in range(rng.randrange(6))
        ]

    def render(messages):
        return "".join(f"[{role}\n{text}]\n" for role, text in messages)

    pairs = [
        (prefix + generate_turns(), prefix + generate_turns())
        for prefix in (generate_turns() for _ in range(80))
    ]
    sides = (
        [
            (conv_id, turn, *message)
            for conv_id, pair in enumerate(pairs)
            for turn, message in enumerate(pair[side])
        ]
        for side in (0, 1)
    )
    rows = formatted(spark, *sides, template=TEMPLATE, turns_per_row=turns_per_row)
    for conv_id, pair in enumerate(pairs):
        parts, prompt_turns = [
            row for row in rows if row["conv_id"] == conv_id
        ], commonprefix(pair)
        assert "".join(part["prompt"] for part in parts) == render(prompt_turns)
        for side, messages in zip(("chosen", "rejected"), pair, strict=True):
            completion_turns = messages[len(prompt_turns) :]
            assert "".join(part[side] for part in parts) == render(completion_turns)
            responses = [
                f"{text}]" for role, text in completion_turns if role == "assistant"
            ]
            assert [
                text for part in parts for text in extract_loss_span_texts(part, side)
            ] == responses


def test_handles_nulls_ties_duplicates_and_missing_sides(spark):
    long_text = "x" * 1_000_000
    chosen = [
        (None, 0, "user", "lost"),
        (1, 0, None, None),
        (1, 0, None, None),
        (1, None, "user", "z"),
    ]
    chosen += [(2, 0, "u", long_text)]
    rejected = [(1, 0, "user", ""), (3, 0, "user", "b"), (3, 0, "user", "a")]
    rows = formatted(spark, chosen, rejected, template=TEMPLATE)
    assert [
        (row["conv_id"], row["prompt"], row["chosen"], row["rejected"]) for row in rows
    ] == [
        (1, "[user\n]\n", "", ""),
        (1, "", "[user\nz]\n", ""),
        (2, "", f"[u\n{long_text}]\n", ""),
        (3, "", "", "[user\na]\n[user\nb]\n"),
    ]
    assert not any(row["is_trainable"] for row in rows)
    assert formatted(spark, [], []) == []
