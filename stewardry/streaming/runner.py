"""Run streaming queries that write to stored tables and resume from checkpoints."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stewardry.functions import json_text
from stewardry.session import session_option
from stewardry.sources.estate import Estate
from stewardry.sources.stored import KeyedTable

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

# State is never evicted, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_to_table(estate: Estate, table_name: str, stream_df: DataFrame) -> DataFrame:
    """Append the stream to a Parquet table with exactly-once semantics, and return the table."""
    path = estate.table_folder(table_name).path
    _run_query(
        estate, table_name, stream_df.writeStream.format("parquet").option("path", path)
    )
    return estate.spark.read.schema(stream_df.schema).parquet(path)


def upsert_aggregate(
    estate: Estate,
    table_name: str,
    agg_df: DataFrame,
    key_cols: Sequence[str],
    count_col: str,
) -> DataFrame:
    """Upsert a streaming aggregation into a table, and return the table.

    Each batch writes only the groups it updated. ``count_col`` must increase with every update to a
    group, so that it identifies the group's latest row even if a batch is written more than once.
    """
    table = KeyedTable(
        estate.table_folder(table_name), agg_df.schema, key_cols, [count_col]
    )
    # Spark only commits state for batches that are evaluated, so a replayed batch must be written, not skipped.
    for_each_batch(
        estate,
        table_name,
        agg_df,
        lambda batch_df, label: table.upsert(batch_df, f"{label}-{estate.run_id}"),
    )
    return table.read()


def for_each_batch(
    estate: Estate,
    checkpoint_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call ``process_batch`` on each micro-batch, with a label that is stable across replays."""

    def process_with_label(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, but the query ID changes too, which keeps labels unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id[:8]}-batch{batch_id}")

    _run_query(
        estate,
        checkpoint_name,
        stream_df.writeStream.outputMode("update").foreachBatch(process_with_label),
    )


def filter_by_batch_keys(
    batch_df: DataFrame, table_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Filter a large table to the rows whose keys appear in the batch.

    An outer or anti join from the batch would shuffle the whole table. A semi join lets Spark broadcast
    the keys when there are few enough, so the table is only scanned.
    """
    return table_df.join(
        batch_df.select(*key_cols).distinct(), list(key_cols), "left_semi"
    )


def _run_query(estate: Estate, checkpoint_name: str, writer: DataStreamWriter) -> None:
    interval = estate.settings.trigger_interval
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    spark = estate.spark
    defaults = _STATE_STORE_DEFAULTS | {
        _SHUFFLE_PARTITIONS_CONF: str(spark.sparkContext.defaultParallelism)
    }
    options = {
        option: spark.conf.get(option, None) or value
        for option, value in defaults.items()
    }
    options[_SHUFFLE_PARTITIONS_CONF] = str(
        estate.settings.state_partitions or options[_SHUFFLE_PARTITIONS_CONF]
    )
    # A streaming query copies the session config at startup, so the overrides can be reverted afterward.
    with ExitStack() as stack:
        for option, value in options.items():
            stack.enter_context(session_option(spark, option, value))
        stack.enter_context(json_text.allow_duplicate_keys(spark))
        query = writer.option(
            "checkpointLocation", f"{estate.output.path}/checkpoints/{checkpoint_name}"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
