"""Helpers for reading documents and isolating input columns from an operator's intermediate columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Key columns from ``pack_rows`` that identify a document and define the corpus sort order.
KEY = ["doc_id", "variant"]

_MAX_DOC_ID = (1 << 63) - 1
_UNSPLIT_BYTES = range(1 << 20, 128 << 20)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``{data_dir}/{table_name}.parquet``.

    A single file of at least 1 MiB that is too small for Spark to split is repartitioned across all cores.
    """
    df = spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")
    if len(df.inputFiles()) == 1:
        file_sizes = df.select("_metadata.file_size").take(1)
        if file_sizes and file_sizes[0].file_size in _UNSPLIT_BYTES:
            return df.repartition(spark.sparkContext.defaultParallelism, df[0])
    return df


def pack_rows(documents: DataFrame) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add a non-null ``doc_id`` and a 31-bit text hash."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID)).alias("doc_id"),
        F.shiftrightunsigned(F.xxhash64(text), 33).alias("variant"),
    )


def original_doc_id(doc_id: Column) -> Column:
    """Restore the original document ID by converting the sentinel from ``pack_rows`` back to null."""
    return F.nullif(doc_id, F.lit(_MAX_DOC_ID))


def row_text() -> Column:
    """Return the text of a row packed by ``pack_rows``, replacing null with an empty string."""
    return F.coalesce(F.col("row.text").cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Splitting on a single character is much faster than regex-matching words."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def unpack_rows(packed_df: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the columns packed by ``pack_rows`` and append ``result_columns``, replacing any of the same name."""
    input_columns = [
        (
            result_columns.pop(name.lower()).alias(name.lower())
            if name.lower() in result_columns
            else F.col("row")[name].alias(name)
        )
        for name in packed_df.schema["row"].dataType.names
    ]
    return packed_df.select(
        *input_columns, *(column.alias(name) for name, column in result_columns.items())
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def as_generator(column: Column) -> Column:
    """Wrap an expensive column in a generator, which, unlike a projection, is not recomputed for downstream filters."""
    return F.explode_outer(F.array(column))
