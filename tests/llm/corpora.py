"""Small synthetic corpora and helpers for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "variant",
    "line",
    "size",
    "block",
    "count",
    "first",
    "rest",
    "gone",
    "repeat",
    "a.b c",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "\n\n",
    "ÉÈ ß İ 😀 中文 x y",
    "a\x00b\r\nc\n",
]


def generate_text(seed: object, word_count: int, vocabulary_size: int = 5000) -> str:
    """Generate `word_count` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocabulary_size)) for _ in range(word_count))


def word(number: int) -> str:
    syllables = ["ka", "lo", "mi", "ré", "tu", "san", "e", "dor", "pi", "u"]
    return "".join(syllables[int(digit)] for digit in str(number))


def replace_random_words(text: str, seed: object, count: int) -> str:
    """Return the text after `count` random word replacements."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(count):
        words[rng.randrange(len(words))] = word(rng.randrange(10**6))
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def reference_connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its component by propagating labels until convergence."""
    labels = {node: node for node in nodes}
    while unconverged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unconverged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
