"""Test fuzzy line deduplication against brute-force pairwise edit similarity."""

import random
import re
import string
import struct
from collections import Counter
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stewardry.llm import fuzzy_lines
from stewardry.llm.documents import pack_rows
from stewardry.llm.fuzzy_lines import (
    LineMatchConfig,
    _compute_simhashes,
    drop_repeated_lines,
    remove_repeated_lines,
)
from stewardry.llm.line_anchors import with_anchors, with_buckets
from stewardry.sources.scratch import materialize, scratch_folder
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    reference_connected_components,
    generate_text,
)
from tests.support import rows_moved, collect_dicts


def normalise_line(line):
    return " ".join(
        re.findall(rf"[^{re.escape(string.punctuation)}\x00-\x20\x7f]+", line.lower())
    )


def compute_simhash_blocks(line, config):
    """Compute a line's SimHash blocks using the same bit layout as the operator."""
    word_hashes = [
        struct.pack("<Q", xxh64_intdigest(word.encode(), 42))
        for word in set(line.split(" "))
    ]

    def compute_bit(bit_index):
        (seed, shift), counter = divmod(bit_index // 7, 9), bit_index % 7
        hash_seed = xxh64_intdigest(struct.pack("<i", seed), 42)
        return 2 * sum(
            xxh64_intdigest(h, hash_seed) >> shift + 9 * counter & 1
            for h in word_hashes
        ) > len(word_hashes)

    width = config.block_bits
    return {
        (block, *map(compute_bit, range(block * width, (block + 1) * width)))
        for block in range(config.blocks)
    }


def brute_force_deduplicate_lines(texts, config):
    lines = {
        (doc, line_no): line
        for doc, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
    }
    normalised_lines = {
        position: normalised
        for position, line in lines.items()
        if (normalised := normalise_line(line))
    }
    similar_pairs = duckdb.connect().execute(
        """WITH lines AS (FROM unnest(?::varchar[]) WITH ORDINALITY AS t(line, n))
        SELECT a.n - 1, b.n - 1 FROM lines a JOIN lines b ON a.n < b.n
        WHERE levenshtein(a.line, b.line) <= greatest(length(a.line), length(b.line)) * ?::double + 1e-9""",
        [
            [line.replace("é", "E") for line in normalised_lines.values()],
            1 - config.min_similarity,
        ],
    )
    positions = list(normalised_lines)
    edges = [(positions[a], positions[b]) for a, b in similar_pairs.fetchall()]
    retained = [
        position
        for position, root in reference_connected_components(list(lines), edges).items()
        if position == root
    ]
    return [
        "\n".join(lines[position] for position in retained if position[0] == doc)
        for doc in range(len(texts))
    ]


def run_line_deduplication(spark, texts, config=LineMatchConfig()):
    return [
        row.text
        for row in sorted(
            remove_repeated_lines(documents(spark, enumerate(texts)), config).collect()
        )
    ]


@pytest.mark.parametrize(
    "match", [LineMatchConfig(), LineMatchConfig(0.9, blocks=3, block_bits=7)]
)
def test_keeps_one_line_per_connected_component(spark, match):
    rng, lines = random.Random(3), []
    for cluster in range(12):
        line = generate_text(cluster, rng.choice([3, 20, 60]))
        for _ in range(rng.choice([1, 4, 25])):
            line = replace_random_words(line, rng.random(), rng.randrange(2))
            lines += [line, " ".join(rng.sample(line.split(" "), line.count(" ") + 1))][
                : rng.choice([1, 1, 2])
            ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    assert run_line_deduplication(spark, texts, match) == brute_force_deduplicate_lines(
        texts, match
    )


def test_ignores_case_and_punctuation_and_preserves_blank_lines(spark):
    texts = [
        "Hello, World!\n\n---\nown line\nhello   world",
        "---\n\nHELLO WORLD.\r\nanother line\n",
        "own line",
    ]
    assert run_line_deduplication(spark, texts) == [
        "Hello, World!\n\n---\nown line",
        "---\n\nanother line\n",
        "",
    ]


def test_removes_most_near_duplicate_paragraphs_and_keeps_unrelated_ones(spark):
    originals = [generate_text(seed, 100) for seed in range(100)]
    actual = run_line_deduplication(
        spark,
        [*originals, *(replace_random_words(line, line, 1) for line in originals)],
    )
    assert actual[:100] == originals
    assert actual[100:].count("") >= 70


def test_detects_word_replacements_typos_and_shifts_down_to_min_similarity(spark):
    rng = random.Random(11)

    def replace_words(line):
        return replace_random_words(line, line, (line.count(" ") + 1) // 6)

    def add_typos(line):
        positions = set(rng.sample(range(len(line)), len(line) // 9))
        return "".join(
            "x" if position in positions else char for position, char in enumerate(line)
        )

    def drop_prefix(line):
        return line[len(line) // 6 :]

    # Generate synthetic lines and a corrupted copy of each.
    originals = [generate_text(seed, rng.randrange(6, 30)) for seed in range(60)]
    texts = [
        *originals,
        *(
            [replace_words, add_typos, drop_prefix][i // 20](line)
            for i, line in enumerate(originals)
        ),
    ]
    actual = run_line_deduplication(spark, texts)
    expected = brute_force_deduplicate_lines(texts, LineMatchConfig())
    assert all(
        text == expected_text
        for text, expected_text in zip(actual, expected, strict=True)
        if expected_text
    )
    for start in (60, 80, 100):
        assert (
            actual[start : start + 20].count("")
            >= 0.9 * expected[start : start + 20].count("")
            > 15
        )


def test_computes_one_simhash_over_all_words_for_any_line_length(spark):
    config = LineMatchConfig()
    texts = [
        " ".join(map(corpora.word, range(n)))
        for n in (1, 28, 511, 512, 1022, 1023, 3000)
    ]
    hashed = _compute_simhashes(
        pack_rows(documents(spark, enumerate(texts))),
        config.blocks,
        config.block_bits // 7,
    ).collect()
    assert sorted(row.place.doc_id for row in hashed) == list(range(len(texts)))
    shifts = [bit // 7 + 9 * (bit % 7) for bit in range(config.block_bits)]
    for row in hashed:
        blocks = {
            (n, *(row[f"block_{n}"] >> shift & 1 for shift in shifts))
            for n in range(config.blocks)
        }
        assert blocks == compute_simhash_blocks(texts[row.place.doc_id], config)


def test_handles_edge_case_and_very_long_texts(spark):
    long_line = generate_text(1, 60_000, 10**6)
    many_lines = "\n".join(generate_text(seed, 6) for seed in range(5000))
    actual = run_line_deduplication(
        spark,
        [
            *EDGE_CASE_TEXTS,
            long_line,
            f"{long_line} a",
            many_lines,
            f"{many_lines}\nnew",
        ],
    )
    assert actual == [*EDGE_CASE_TEXTS, long_line, "", many_lines, "new"]


def test_drops_emptied_documents_and_treats_duplicate_rows_as_one_document(spark):
    rows = [
        (None, "same\nmine"),
        (3, "same"),
        (3, "same"),
        (7, "Same!\n"),
        (8, None),
        (9, ""),
    ]
    actual = collect_dicts(
        drop_repeated_lines(corpora.with_conflicting_columns(documents(spark, rows)))
    )
    corpora.assert_conflicting_columns_preserved(actual)
    expected = [(None, "mine"), (3, "same"), (3, "same"), (8, None), (9, "")]
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(expected)


def test_handles_empty_input(spark):
    assert run_line_deduplication(spark, []) == []


def test_matches_lines_with_same_word_set_by_exact_edit_distance(spark):
    rng, texts = random.Random(8), []
    for seed in range(150):
        words = generate_text(seed, 3).split(" ")
        line = [*words, *rng.choices(words, k=rng.randrange(40))]
        edited = [
            new
            for old in line
            for new in rng.choice([[old]] * 8 + [[], rng.choices(words, k=2)])
        ]
        texts += [
            " ".join(line),
            " ".join([*edited, *sorted(set(words) - set(edited))]),
        ]
    expected = brute_force_deduplicate_lines(texts, LineMatchConfig())
    assert 30 < expected.count("") < 120
    assert run_line_deduplication(spark, texts) == expected


def test_avoids_pairwise_comparison_of_large_clusters_in_one_bucket(spark):
    rng = random.Random(5)
    words = sorted(set(generate_text(1, 40).split(" ")))
    outlier, *permutations = (rng.sample(words, len(words)) for _ in range(3))
    suffixes = rng.sample(list(combinations(words, 2)), 300)
    clusters = [
        [" ".join([*permutation, *suffix]) for suffix in suffixes]
        for permutation in permutations
    ]
    with rows_moved(spark) as row_counts:
        actual = run_line_deduplication(
            spark, [" ".join(outlier), *clusters[0], *clusters[1]]
        )
    assert list(filter(None, actual)) == [
        " ".join(outlier),
        clusters[0][0],
        clusters[1][0],
    ]
    assert max(row_counts) < 10 * len(actual)


def test_outlier_joins_cluster_through_single_similar_member(spark):
    def build_line(changed):
        return " ".join(
            [
                "aaaa",
                "zzzz",
                *("zzzz" if position in changed else "aaaa" for position in range(38)),
            ]
        )

    cluster = [
        build_line(positions) for positions in list(combinations(range(38), 2))[:300]
    ]
    base = build_line(())
    bridge = build_line(range(9))
    outlier = build_line(range(18))
    unrelated = build_line(range(38))
    assert list(
        filter(
            None,
            run_line_deduplication(spark, [base, *cluster, bridge, outlier, unrelated]),
        )
    ) == [base, unrelated]


def test_skips_text_comparison_for_accidental_band_collisions(spark, monkeypatch):
    verify_pairs = fuzzy_lines._judged
    compared_pairs = set()

    def spy_verify_pairs(pairs_df, *args):
        compared_pairs.update(
            map(frozenset, pairs_df.select("line", "other").collect())
        )
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(fuzzy_lines, "_judged", spy_verify_pairs)
    rng = random.Random(2)
    unrelated = ["".join(rng.choices("abcde", k=120)) for _ in range(2000)]
    actual = run_line_deduplication(
        spark, [*unrelated, *(line[:100] for line in unrelated[:20])]
    )
    assert actual == [*unrelated, *[""] * 20]
    assert len(compared_pairs) < 60


def test_cleans_up_intermediate_scratch_files(spark):
    folder = scratch_folder(spark)
    texts = [generate_text(seed, 30) for seed in range(300)]
    names_before = set(folder.names())
    assert run_line_deduplication(
        spark, [*texts, replace_random_words(texts[0], 0, 1)]
    ) == [*texts, ""]
    assert len(set(folder.names()) - names_before) == 1


def test_verifies_all_pairs_in_batches_sized_by_line_count(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "_PAIRS_AT_ONCE", 1)
    lines = [(n, "ab"[n % 2] * 10 + str(n)) for n in range(9)]
    texts_df = spark.createDataFrame(lines, "line bigint, text string")
    pairs = list(combinations(range(len(lines)), 2))
    duplicated_pairs_df = spark.createDataFrame(pairs * 2, "line bigint, other bigint")
    verified_df = fuzzy_lines._judged(duplicated_pairs_df, texts_df, len(lines), 0.8)
    assert sorted(row[:3] for row in verified_df.collect()) == [
        (a, b, a % 2 == b % 2) for a, b in pairs
    ]
    assert len({path.rpartition("/")[0] for path in verified_df.inputFiles()}) == len(
        pairs
    ) / len(lines)


def test_skips_pairs_connected_by_pivots_but_compares_bridge_pairs(spark, monkeypatch):
    verify_pairs = fuzzy_lines._judged
    compared_pairs = set()

    def spy_verify_pairs(pairs_df, *args):
        compared_pairs.update(map(tuple, pairs_df.select("line", "other").collect()))
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(fuzzy_lines, "_judged", spy_verify_pairs)
    packed_df = pack_rows(
        documents(
            spark,
            enumerate(
                "b" * edits + "a" * (40 - edits) for edits in (0, 2, 4, 6, 13, 30)
            ),
        )
    )
    positions_df = packed_df.selectExpr(
        "doc_id AS line", "struct(doc_id, variant, 0 AS line_no) AS place"
    )
    candidate_rows = [
        *((line, 7, None) for line in range(4)),
        *((line, None, line - 1) for line in range(2, 6)),
    ]
    candidates_df = spark.createDataFrame(
        candidate_rows, "line bigint, bucket bigint, other bigint"
    )
    pivot_edges_df, bridge_edges_df = fuzzy_lines._build_similarity_edges(
        candidates_df, [], positions_df, packed_df, 0.8
    )
    assert sorted(map(tuple, pivot_edges_df.collect())) == [(1, 0), (2, 0), (3, 0)]
    assert sorted(map(tuple, bridge_edges_df.collect())) == [(4, 3)]
    assert compared_pairs == {(1, 0), (2, 0), (3, 0), (4, 3), (5, 4)}


def test_band_batches_prune_anchor_columns_and_match_single_pass_buckets(spark):
    lines_df = materialize(
        with_anchors(
            documents(spark, [(seed, generate_text(seed, 20)) for seed in range(5)]),
            0.8,
        )
    )
    batches = [
        with_buckets(lines_df, range(start, start + 8), 0.8) for start in (0, 8, 16)
    ]
    for batch_df in batches:
        scan = batch_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        assert (
            sum(
                name.startswith("anchor_")
                for name in scan.requiredSchema().fieldNames()
            )
            == 32
        )
    single_pass_rows = with_buckets(lines_df, range(24), 0.8).collect()
    assert sorted(row for batch_df in batches for row in batch_df.collect()) == sorted(
        single_pass_rows
    )


def test_rejects_unrelated_long_line_pairs_without_alignment(spark, monkeypatch):
    monkeypatch.setattr(
        fuzzy_lines,
        "_edits_word_by_word",
        lambda *_: F.raise_error("aligned").cast("int"),
    )
    rng = random.Random(4)
    lines = [
        (n, "".join(rng.choices(string.ascii_lowercase + "é    ", k=900 + 20 * n)))
        for n in range(6)
    ]
    texts_df = spark.createDataFrame(lines, "line bigint, text string")
    pairs_df = spark.createDataFrame(
        list(combinations(range(len(lines)), 2)), "line bigint, other bigint"
    )
    assert [
        row.similar
        for row in fuzzy_lines._judged(pairs_df, texts_df, len(lines), 0.8).collect()
    ] == [False] * 15


def test_lower_bound_never_exceeds_edit_distance(spark):
    # Generate synthetic lines and a corrupted copy of each.
    rng = random.Random(6)
    alphabet = string.ascii_lowercase + " é中😀"
    pairs = []
    for _ in range(1000):
        line = rng.choices(alphabet, k=rng.randrange(1, 90))
        other_line = list(line)
        for _ in range(rng.randrange(5)):
            position = rng.choice(
                [0, rng.randrange(len(other_line) + 1), max(len(other_line) - 3, 0)]
            )
            other_line[position : position + rng.randrange(4)] = rng.choices(
                alphabet, k=rng.randrange(4)
            )
        pairs += [
            ("".join(line), "".join(other_line)),
            ("".join(other_line), "".join(line)),
        ]
    first_line = F.col("one")
    other_line = F.col("other")
    edit_distance = F.levenshtein("one", "other")
    distances_df = spark.createDataFrame(pairs, "one string, other string").select(
        edit_distance,
        fuzzy_lines._edit_distance_lower_bound(first_line, other_line, edit_distance),
    )
    assert (
        min(exact - lower_bound for exact, lower_bound in distances_df.collect()) == 0
    )
