"""Queries that run each operator with production settings on a full table from a Parquet data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.llm import bpe
from stewardry.llm.documents import read_table
from stewardry.llm.fuzzy_lines import remove_repeated_lines
from stewardry.llm.hilbert_shards import assign_shards
from stewardry.llm.jaccard_join import similar_document_groups
from stewardry.llm.line_rules import RULES, clean_lines, with_word_statistics
from stewardry.llm.mixing import mix_sources
from stewardry.llm.quality_classifier import (
    MIN_SCORE,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from stewardry.llm.repeated_passages import remove_repeated_passages
from stewardry.llm.top_k import quantise, top_inner_products
from stewardry.sources.scratch import materialize


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, cleaned text, and whether it passes the word and line rules."""
    cleaned = clean_lines(with_word_statistics(_read_texts(spark, data_dir)))
    return cleaned.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (F.col("kept") & ~F.col("base_failed")).alias("kept"),
        *(f"n_{rule}_lines" for rule in RULES),
        "lost_share",
        "clean_text",
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus at its original size with flatter source weights, returning one row per document copy."""
    return mix_sources(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    ).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether it is in the holdout set."""
    documents = _read_texts(spark, data_dir)
    scored = score_quality(documents, train_quality_model(documents, data_dir))
    predicted = (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def train_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on the ``labels`` table, holding out a fixed 25% for evaluation."""
    return fit_quality_model(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(~_is_held_out()),
    )


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in eight shards of equal row count, clustered by source, language and size."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    size = (F.length(content).cast("bigint") + 1).alias("size")
    checksum = F.crc32(content).alias("text_crc32")
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", size, checksum
    )
    return assign_shards(
        materialize(metadata), ["source", "lang", "size"], shard_count=8
    ).select(
        *("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot"),
        *(
            F.lit(None).cast("int").alias("grown_shard"),
            "curve_index",
            "source",
            "lang",
        ),
    )


def repeated_passage_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 100+ bytes and return each document's removal counts and a hash of the rest."""
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint")
    return remove_repeated_passages(_read_texts(spark, data_dir), min_bytes=100).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trip_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, and hashes of its token ids and decoded text."""
    documents = _read_texts(spark, data_dir)
    return bpe.round_trip(
        documents, bpe.compile_lexicon(documents, bpe.load_default_vocabulary())
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by quantised inner product for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(F.col("embedding")).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and match count (Jaccard >= 0.9 on three-word shingles)."""
    return similar_document_groups(
        _read_texts(spark, data_dir), words=3, min_similarity=0.9
    )


def line_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
