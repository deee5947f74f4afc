"""Tests for passage deduplication and its index against brute-force reference implementations."""

import hashlib
import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stewardry.llm.arrays import flatten_bytes
from stewardry.llm.queries import repeated_passage_digest
from stewardry.llm.repeated_passages import remove_repeated_passages
from stewardry.llm.run_length_index import (
    build_index,
    matching_statistics,
    has_earlier_occurrence,
)
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import collect_dicts, run_sql, get_shared_tables_dir


def brute_force_deduplicate_passages(texts, length):
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                removed_mask[start : start + length] = True
            seen.add(window)
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield [{"first": first, "end": end} for first, end in spans], np.frombuffer(
            data, np.uint8
        )[~removed_mask].tobytes()


def assert_matches_brute_force(spark, texts, length, **options):
    result_df = remove_repeated_passages(
        documents(spark, enumerate(texts)), length, **options
    )
    rows = sorted(collect_dicts(result_df), key=lambda row: row["doc_id"])
    actual = [(row["removed_spans"], row["kept_bytes"]) for row in rows]
    assert actual == list(brute_force_deduplicate_passages(texts, length))


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00", max_size=40), min_size=1, max_size=5))
def test_index_matches_naive_suffix_array(texts):
    index = build_index(*flatten_bytes(pa.array(texts)))
    symbols = [
        symbol
        for sentinel, text in enumerate(texts)
        for symbol in [*(ord(c) + len(texts) for c in text), sentinel]
    ]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert np.repeat(index.symbols, index.lengths).tolist() == [
        symbols[start - 1] for start in suffix_array
    ]
    predecessors, lcp_lengths = matching_statistics(index)
    for prev, start in zip(suffix_array, suffix_array[1:], strict=False):
        assert (predecessors[start], lcp_lengths[start]) == (
            prev,
            len(commonprefix([symbols[prev:], symbols[start:]])),
        )


def test_duplicate_documents_add_few_index_runs():
    single_index, duplicated_index = (
        build_index(*flatten_bytes(pa.array([generate_text(1, 500)] * count)))
        for count in (1, 50)
    )
    assert len(duplicated_index.symbols) <= len(single_index.symbols) + 50


def test_handles_shard_too_large_for_packed_sort_keys():
    data = random.Random(0).randbytes(1_100_000)
    is_repeated = has_earlier_occurrence(
        build_index(*flatten_bytes(pa.array([data, data[::-1], data[500:900]]))), 100
    )
    assert np.flatnonzero(is_repeated).tolist() == list(range(2_200_002, 2_200_303))


def test_handles_duplicates_overlaps_and_edge_case_texts(spark):
    base_text = generate_text(1, 300)
    long_text = generate_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        base_text,
        base_text,
        replace_random_words(base_text, 3, 4),
        "x" * 99,
        "x" * 100,
        "x" * 101,
        "é" * 400,
        "ab " * 50_000,
    ]
    assert_matches_brute_force(
        spark,
        [
            *texts,
            long_text,
            base_text[:60],
            f"{base_text[60:160]}|{long_text[60_000:140_000]}",
        ],
        100,
    )


@pytest.mark.parametrize("length", [1, 7, 12])
def test_short_strings_over_binary_alphabet_match_brute_force(spark, length):
    rng = random.Random(length)
    assert_matches_brute_force(
        spark,
        ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(40)],
        length,
    )


def test_splitting_skewed_shards_preserves_result(spark):
    passage = generate_text(1, 40)
    line = generate_text(2, 12)[:90]
    texts = [
        f"{generate_text(n, 12)} {line if n % 2 else passage} {generate_text(-n, 12)}"
        for n in range(3, 150)
    ]
    assert_matches_brute_force(spark, texts + [passage] * 150, 100, shard_bytes=4000)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    rows = [(None, text), (5, text), (5, text), (5, other_text), (-3, None)]
    actual = collect_dicts(
        remove_repeated_passages(
            corpora.with_conflicting_columns(documents(spark, rows))
        )
    )
    corpora.assert_conflicting_columns_preserved(actual)
    kept_texts = [(row["doc_id"], row["kept_bytes"].decode()) for row in actual]
    assert sorted(kept_texts, key=repr) == sorted(
        [(None, ""), (5, text), (5, text), (5, other_text), (-3, "")], key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(remove_repeated_passages(documents(spark, []))) == []


def test_digest_matches_brute_force_on_shared_documents(spark):
    data_dir = get_shared_tables_dir("sf0.01")
    texts = [
        row["text"]
        for row in run_sql("SELECT text FROM documents ORDER BY doc_id", data_dir)
    ]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            texts, brute_force_deduplicate_passages(texts, 100), strict=True
        )
    ]
    assert [
        row[1:] for row in sorted(repeated_passage_digest(spark, data_dir).collect())
    ] == expected
