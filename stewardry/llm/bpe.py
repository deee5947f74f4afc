"""Byte-level BPE encoding and decoding of a corpus, with the same results as the ``tokenizers`` library.

Frequent words in the corpus are encoded once and compiled into a transducer that executors memory-map.
All other words fall back to exact BPE merging, so the lexicon affects only performance.
"""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    slice_by_cost,
    iter_text_chunks,
    iter_text_slices,
)
from stewardry.llm.bpe_vocabulary import (
    SHORT_WORD_BYTES,
    Vocabulary,
    WordSplitter,
    load_vocabulary,
    apply_merges,
    decode_to_bytes,
)
from stewardry.llm.documents import pack_rows, unpack_rows, row_text
from stewardry.llm.transducer import compile_transducer, mmap_transducer, transduce
from stewardry.sources.scratch import materialize, scratch_folder

# Each distinct word is looked up once per chunk, so larger chunks need fewer lookups.
_CHUNK_BYTES = 2 << 20


class Lexicon(NamedTuple):
    """A vocabulary and the ``SparkFiles`` name of its transducer, valid within the current Spark application."""

    vocabulary: Vocabulary
    file_name: str


def load_default_vocabulary() -> Vocabulary:
    """``byte_bpe_50k.json`` from the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def compile_lexicon(
    documents: DataFrame, vocabulary: Vocabulary, max_words: int = 100_000
) -> Lexicon:
    """Compile the most frequent words in the corpus into a transducer and distribute it to the executors.

    Collects at most ``max_words`` words of up to 64 bytes to the driver. Words tied at the frequency cutoff
    and words that occur only once are excluded, and fall back to BPE merging during encoding.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(vocabulary)
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            data, offsets = flatten_bytes(chunk["text"])
            words, counts = (
                to_binary_array(data, splitter.boundaries(data, offsets))
                .value_counts()
                .flatten()
            )
            is_short = pc.less_equal(pc.binary_length(words), SHORT_WORD_BYTES)
            yield pa.record_batch({"word": words, "uses": counts}).filter(is_short)

    partial_counts = (
        pack_rows(documents)
        .select(_valid_text().alias("text"))
        .mapInArrow(count_words, "word binary, uses bigint")
    )
    word_counts = materialize(
        partial_counts.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter(F.col("uses") > 1)
    )
    frequent_words = (
        word_counts.filter(F.col("uses") > _frequency_cutoff(word_counts, max_words))
        .toArrow()["word"]
        .combine_chunks()
    )

    token_ids, offsets = (
        values.tolist()
        for values in apply_merges(vocabulary, *flatten_bytes(frequent_words))
    )
    spans = zip(frequent_words.to_pylist(), pairwise(offsets), strict=True)
    entries = {word: tuple(token_ids[start:end]) for word, (start, end) in spans}
    entries |= {token: (token_id,) for token, token_id in vocabulary.specials.items()}
    folder = scratch_folder(documents.sparkSession)
    file_name = f"lexicon-{uuid4().hex}.bin"
    folder.write_bytes(file_name, compile_transducer(entries))
    documents.sparkSession.sparkContext.addFile(f"{folder.path}/{file_name}")
    return Lexicon(vocabulary, file_name)


def encode(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Tokenize the full text of each document into a ``token_ids`` column.

    Null or empty text yields no tokens, and invalid UTF-8 is treated as U+FFFD. Special tokens are recognized
    in the text but never inserted. Rows are encoded independently, so document IDs and duplicates have no effect.
    """

    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(lexicon, batches)

    return unpack_rows(
        pack_rows(documents),
        token_ids=_call_nondeterministic_udf(encode_udf, "array<int>", _valid_text()),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` text column.

    Null and unknown IDs are skipped, a null array yields an empty string, and truncated characters become U+FFFD.
    """

    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_cost(
                batch.value_lengths().to_numpy(), _CHUNK_BYTES // 8
            ):
                yield _decode_ids(vocabulary, batch[row_slice])

    token_ids = F.array_compact(F.coalesce(F.col("row.token_ids"), F.array())).cast(
        "array<int>"
    )
    return unpack_rows(
        df.select(F.struct("*").alias("row")),
        decoded=_call_nondeterministic_udf(decode_udf, "string", token_ids),
    )


def round_trip(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode and decode in a single UDF, avoiding serializing tokens to Spark and back between the steps."""

    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in _encode_batches(lexicon, batches):
            yield pa.StructArray.from_arrays(
                [token_ids, _decode_ids(lexicon.vocabulary, token_ids)], ["ids", "text"]
            )

    packed_df = pack_rows(documents).withColumn(
        "both",
        _call_nondeterministic_udf(
            round_trip_udf, "ids array<int>, text string", _valid_text()
        ),
    )
    return unpack_rows(
        packed_df, token_ids=F.col("both.ids"), decoded=F.col("both.text")
    )


def _valid_text() -> Column:
    return F.make_valid_utf8(row_text())


def _call_nondeterministic_udf(
    func: Callable, return_type: str, column: Column
) -> Column:
    """Apply an Arrow UDF, marked nondeterministic so Spark does not re-evaluate it for each use of its result."""
    return F.arrow_udf(func, return_type).asNondeterministic()(column)


def _frequency_cutoff(word_counts: DataFrame, max_words: int) -> int:
    """Return the lowest frequency that at most ``max_words`` words exceed.

    The collected histogram is small: there are fewer than sqrt(2 * total occurrences) distinct frequencies.
    """
    for frequency, num_words in sorted(
        word_counts.groupBy("uses").count().collect(), reverse=True
    ):
        max_words -= num_words
        if max_words < 0:
            return frequency
    return 0


def _encode_batches(
    lexicon: Lexicon, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    splitter = WordSplitter(lexicon.vocabulary)
    transducer = mmap_transducer(SparkFiles.get(lexicon.file_name))
    for batch in batches:
        for row_slice in iter_text_slices(batch, _CHUNK_BYTES):
            data, offsets = flatten_bytes(batch[row_slice])
            boundaries = splitter.boundaries(data, offsets)
            words = to_binary_array(data, boundaries).dictionary_encode()
            lexicon_tokens = list_array(
                *transduce(transducer, *flatten_bytes(words.dictionary))
            )
            miss_indices = np.flatnonzero(
                lexicon_tokens.value_lengths().to_numpy() == 0
            )
            fallback_tokens = list_array(
                *apply_merges(
                    lexicon.vocabulary,
                    *flatten_bytes(words.dictionary.take(miss_indices)),
                )
            )
            take_indices = np.arange(len(lexicon_tokens))
            take_indices[miss_indices] = len(lexicon_tokens) + np.arange(
                len(miss_indices)
            )
            word_tokens = pa.concat_arrays([lexicon_tokens, fallback_tokens]).take(
                take_indices[words.indices.to_numpy()]
            )
            yield pa.ListArray.from_arrays(
                word_tokens.offsets.take(np.searchsorted(boundaries, offsets)),
                word_tokens.values,
            )


def _decode_ids(vocabulary: Vocabulary, token_ids: pa.Array) -> pa.Array:
    decoded_bytes = to_binary_array(
        *decode_to_bytes(
            vocabulary,
            token_ids.flatten().to_numpy(),
            lengths_to_offsets(token_ids.value_lengths().to_numpy()),
        )
    )
    return pa.array(
        [text.decode(errors="replace") for text in decoded_bytes.to_pylist()],
        pa.string(),
    )
