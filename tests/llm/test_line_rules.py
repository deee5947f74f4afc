"""Test line rules on worked examples, and word statistics against a pure Python reference."""

import re
from collections import Counter

from stewardry.llm.line_rules import LineRules, clean_lines, with_word_statistics
from stewardry.llm.queries import line_quality_report
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import (
    collect_dicts,
    run_sql,
    get_shared_tables_dir,
    collect_sorted_tuples,
)


def by_counting(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    frequencies = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if frequencies[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return *counts, n_repeated, len(words) < 50 or 100 * n_repeated > 50 * len(words)


def test_word_statistics_match_reference(spark):
    half_repeated = f"{generate_text(1, 15, 10**6)} {generate_text(2, 30, 10**6)} {generate_text(1, 15, 10**6)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n \nx\n \nx\r",
        "<b>#1 & 100%</b>",
        half_repeated,
        generate_text(3, 200_000, 70),
    ]
    stats_df = with_word_statistics(documents(spark, enumerate(texts))).drop("text")
    assert [row[1:] for row in sorted(stats_df.collect())] == list(
        map(by_counting, texts)
    )


def test_each_rule_removes_matching_lines(spark):
    good = [
        f"{generate_text(1, 80)}.",
        "",
        f"{generate_text(2, 60)} privacy policy. And so on",
        "他走了。",
        "“A design in progress.”",
    ]
    bad = [
        "© Acme. All Rights Reserved.",
        "Home | News | About.",
        "Read more...",
        "no sentence here",
        "BUY!! NOW!!",
    ]
    [row] = collect_dicts(
        clean_lines(documents(spark, [(1, "\n".join([*bad[:2], *good, *bad[2:]]))]))
    )
    assert row["clean_text"] == "\n".join(good)
    assert (
        row["n_boilerplate_lines"],
        row["n_navigation_lines"],
        row["n_punctuation_lines"],
    ) == (1, 2, 2)
    assert row["kept"] and row["lost_share"] == len("".join(bad)) / len(
        "".join(good + bad)
    )


def test_loss_share_threshold_is_inclusive(spark):
    texts = ["Fine.\nwrong", "Fine.\nwronger", None, "", " \n"]
    cleaned_df = clean_lines(
        documents(spark, enumerate(texts)), LineRules(loss_share=0.5)
    )
    expected = [
        (0, "Fine.", True),
        (1, "Fine.", False),
        (2, "", False),
        (3, "", False),
        (4, " \n", False),
    ]
    assert collect_sorted_tuples(cleaned_df, "doc_id", "clean_text", "kept") == expected


def test_handles_null_ids_duplicates_conflicting_columns_and_empty_input(spark):
    df = corpora.with_conflicting_columns(
        documents(spark, [(None, "Yes."), (1, "Yes."), (1, "Yes.")])
    )
    actual = collect_dicts(
        clean_lines(with_word_statistics(df.selectExpr("*", "'old' AS KEPT")))
    )
    corpora.assert_conflicting_columns_preserved(actual)
    assert [(row["kept"], row["n_words"]) for row in actual] == [(True, 1)] * 3
    assert collect_dicts(clean_lines(with_word_statistics(df.limit(0)))) == []


def test_report_matches_reference_counts_and_quality_labels(spark):
    data_dir = get_shared_tables_dir("sf0.01")
    input_rows = run_sql(
        "SELECT text, quality FROM documents LEFT JOIN labels USING (doc_id) ORDER BY doc_id",
        data_dir,
    )
    report = sorted(line_quality_report(spark, data_dir).collect())
    assert [row[1:7] for row in report] == [
        by_counting(row["text"]) for row in input_rows
    ]
    confusion = Counter(
        (input_rows[row.doc_id]["quality"], row.kept)
        for row in report
        if not row.base_failed
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )
