"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stewardry.llm import bpe
from stewardry.llm.arrays import flatten_bytes, list_array
from stewardry.llm.bpe_vocabulary import WordSplitter, load_vocabulary, apply_merges
from stewardry.llm.queries import token_round_trip_digest
from stewardry.llm.transducer import compile_transducer, mmap_transducer, transduce
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import (
    collect_dicts,
    run_sql,
    get_shared_tables_dir,
    collect_sorted_tuples,
)

EDGE_CASE_FRAGMENTS = [
    *"'''  stremvld\n\t  \x85\x1c1²é中😀.!S",
    "'ll",
    "'re",
    "aaa",
    "====" * 20,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_default_vocabulary()


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_pre_tokenization_and_merges_match_reference(library, vocabulary, texts):
    data, offsets = flatten_bytes(pa.array(texts))
    boundaries = WordSplitter(vocabulary).boundaries(data, offsets)
    words = [
        text[start:end]
        for text in texts
        for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert [
        data[start:end].tobytes().decode() for start, end in pairwise(boundaries)
    ] == words
    ids = [
        token
        for text in texts
        for token in library.encode(text, add_special_tokens=False).ids
    ]
    assert apply_merges(vocabulary, data, boundaries)[0].tolist() == ids


def test_transducer_shares_suffixes_and_rejects_unknown_words(tmp_path):
    suffixes = {b"": (), b"s": (7,), b"ing": (8, 9)}
    stems = {b"walk": 1, b"talk": 2}
    lexicon = {
        stem + suffix: (token, *ids)
        for stem, token in stems.items()
        for suffix, ids in suffixes.items()
    }
    (tmp_path / "lexicon").write_bytes(compile_transducer(lexicon))
    transducer = mmap_transducer(str(tmp_path / "lexicon"))
    assert len(np.unique(transducer.targets)) == len("walk") + len("ing") + 1
    actual = list_array(
        *transduce(
            transducer,
            *flatten_bytes(pa.array([*lexicon, b"wal", b"walkings", b"\xff"])),
        )
    )
    assert actual.to_pylist() == [*map(list, lexicon.values()), [], [], []]


@pytest.mark.parametrize("max_words", [0, 50, 100_000])
def test_encoding_matches_reference_and_round_trips_for_any_lexicon_size(
    spark, library, vocabulary, max_words
):
    special_texts = [
        "a  <|endoftext|>'s<|endoftext|><|endoftext|> b",
        "<|endoftext",
        "it'<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *special_texts,
        "ab" * 40_000,
        " " * 5000,
        generate_text(1, 3000, 200),
        generate_text(2, 300_000),
    ]
    df = documents(spark, enumerate(texts))
    encoded_df = bpe.encode(df, bpe.compile_lexicon(df, vocabulary, max_words))
    actual = sorted(
        collect_dicts(bpe.decode(encoded_df, vocabulary)), key=lambda row: row["doc_id"]
    )
    assert [row["token_ids"] for row in actual] == [
        library.encode(text or "").ids for text in texts
    ]
    assert [row["decoded"] for row in actual] == [text or "" for text in texts]


def test_decode_handles_truncated_characters_and_unknown_ids(
    spark, library, vocabulary
):
    truncated_ids = library.encode("😀 x").ids[1:]
    id_lists = [truncated_ids, None, [None, -1, 64, 50257, 2**31 - 1]]
    df = spark.createDataFrame(list(enumerate(id_lists)), "n int, token_ids array<int>")
    assert collect_sorted_tuples(bpe.decode(df, vocabulary), "n", "decoded") == [
        (0, library.decode(truncated_ids)),
        (1, ""),
        (2, "a"),
    ]


def test_handles_null_ids_duplicates_conflicting_columns_and_empty_input(
    spark, vocabulary
):
    df = corpora.with_conflicting_columns(
        documents(spark, [(None, "a"), (1, "a"), (1, "a")])
    )
    lexicon = bpe.compile_lexicon(df.limit(0), vocabulary)
    actual = collect_dicts(bpe.round_trip(df, lexicon))
    corpora.assert_conflicting_columns_preserved(actual)
    assert [row["token_ids"] for row in actual] == [[64]] * 3
    assert collect_dicts(bpe.round_trip(df.limit(0), lexicon)) == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trip_digest_matches_reference_on_shared_documents(spark, library):
    def compute_digest(ids):
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    data_dir = get_shared_tables_dir("sf0.01")
    texts = [
        row["text"]
        for row in run_sql("SELECT text FROM documents ORDER BY doc_id", data_dir)
    ]
    expected = [
        compute_digest(library.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert [
        row[1:] for row in sorted(token_round_trip_digest(spark, data_dir).collect())
    ] == expected
