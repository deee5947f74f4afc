"""Lineage maintenance: replace, batch, recover and audit stored processes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions import names
from stewardry.functions.attributes import (
    ACTIVE,
    ASSET_PROCESS,
    COLUMN_PROCESS,
    is_active,
)
from stewardry.functions.text import contains_any, first_matching_label, join_non_null
from stewardry.operators.numbering import (
    max_id,
    surrogate_id,
    with_range_partitioned_row_numbers,
)
from stewardry.operators.relational import skew_join, union_all
from stewardry.operators.table_lineage import END_TO_END
from stewardry.settings import Settings

DELETION_BATCH_SIZE = 20

# Name substrings that identify a derived table process, and how long it counts as recently created.
DERIVED_NAME_MARKERS = ("ETL:", "Extract:", "Load:")
RECENT_WINDOW_MS = 300_000


def is_replaceable(connection_qn: str) -> Column:
    """Return whether a rebuild of this connection's lineage removes the process."""
    return is_active() & (F.col("connection_qn") == connection_qn)


def replace_connection_lineage(
    processes: DataFrame,
    table_processes: DataFrame,
    column_processes: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return the lineage with the connection's active processes replaced by newly derived ones.

    New IDs are greater than every retained ``process_id`` and ``parent_id``, and otherwise depend only on
    the new processes, so the rebuild is idempotent.
    """
    retained = processes.filter(~is_replaceable(settings.lineage_connection))
    max_retained_id = max_id(retained, F.greatest("process_id", "parent_id"))
    # Use even ID offsets for table processes and odd offsets for column processes.
    table_process_id = (
        max_retained_id
        + surrogate_id(["process_kind", "input_qn", "output_qn", "process_name"]) * 2
    )
    column_process_id = max_retained_id + surrogate_id(["source_column_id"]) * 2 - 1

    new_table_processes = table_processes.withColumns(
        {"process_id": table_process_id, "type_name": F.lit(ASSET_PROCESS)}
    )
    parents = new_table_processes.filter(F.col("process_kind") == END_TO_END).select(
        F.col("process_name").alias("parent_name"),
        F.col("process_id").alias("parent_id"),
    )
    new_column_processes = column_processes.withColumns(
        {"process_id": column_process_id, "type_name": F.lit(COLUMN_PROCESS)}
    )
    new_processes = union_all(
        new_table_processes, skew_join(new_column_processes, parents, ["parent_name"])
    ).withColumns(
        {
            "connection_qn": F.lit(settings.lineage_connection),
            "status": F.lit(ACTIVE),
            "input_qns": F.array("input_qn"),
            "output_qns": F.array("output_qn"),
            "create_time_ms": F.lit(settings.now_ms),
        }
    )
    return retained.unionByName(new_processes.select(*retained.columns))


def diff_rebuilt_lineage(
    processes: DataFrame,
    table_processes: DataFrame,
    column_processes: DataFrame,
    connection_qn: str,
) -> DataFrame:
    """Return the flows that a rebuild would add, remove or merge, keyed by process type, inputs and outputs."""
    stored = processes.filter(is_replaceable(connection_qn)).select(
        "type_name", *input_output_lists(), F.lit(True).alias("is_stored")
    )
    derived = [
        df.select(F.lit(type_name), "input_qn", "output_qn", F.lit(False)).toDF(
            *stored.columns
        )
        for type_name, df in (
            (ASSET_PROCESS, table_processes),
            (COLUMN_PROCESS, column_processes),
        )
    ]
    flows = (
        union_all(stored, *derived)
        .groupBy("type_name", "input_list", "output_list")
        .agg(
            F.count_if("is_stored").alias("stored_count"),
            F.count_if(~F.col("is_stored")).alias("derived_count"),
        )
    )
    stored_count = F.col("stored_count")
    derived_count = F.col("derived_count")
    change_kind = first_matching_label(
        {"added": stored_count < derived_count, "removed": derived_count == 0}, "merged"
    )
    return flows.filter(stored_count != derived_count).withColumn(
        "change_kind", change_kind
    )


def input_output_lists() -> list[Column]:
    """Format a process's inputs and outputs as the pipe-delimited strings ``input_list`` and ``output_list``."""
    return [
        join_non_null(f"{side}_qns", "|").alias(f"{side}_list")
        for side in ("input", "output")
    ]


def assign_deletion_batches(
    processes: DataFrame, batch_size: int = DELETION_BATCH_SIZE
) -> DataFrame:
    """Batch each connection's active processes in ID order, returning the size and ID range of each batch."""
    active = processes.filter(is_active()).select("connection_qn", "process_id")
    numbered = with_range_partitioned_row_numbers(
        active, "connection_qn", F.col("process_id"), "place"
    )
    batch_no = F.floor((F.col("place") - 1) / batch_size).alias("batch_no")
    return numbered.groupBy("connection_qn", batch_no).agg(
        F.count("*").alias("process_count"),
        F.min("process_id").alias("first_process_id"),
        F.max("process_id").alias("last_process_id"),
    )


def find_recent_processes(
    processes: DataFrame, connection_qn: str, now_ms: int
) -> DataFrame:
    """Return the connection's active derived table processes that are under five minutes old or of unknown age."""
    create_time_ms = F.nullifzero("create_time_ms")
    derived = processes.filter(
        is_active(ASSET_PROCESS)
        & (F.col("connection_qn") == connection_qn)
        & contains_any(F.col("process_name"), DERIVED_NAME_MARKERS)
    )
    recent = derived.filter(
        create_time_ms.isNull() | (create_time_ms > now_ms - RECENT_WINDOW_MS)
    )
    return recent.select(
        "process_id",
        "process_name",
        ((now_ms - create_time_ms) / 1000).alias("age_seconds"),
    )


def count_processes(processes: DataFrame) -> DataFrame:
    """Count the active table-level processes that read or write each ``qualified_name``."""
    referenced_qns = F.array_union(
        F.coalesce("input_qns", F.array()), F.coalesce("output_qns", F.array())
    )
    references = processes.filter(is_active(ASSET_PROCESS)).select(
        F.explode(referenced_qns).alias("qualified_name")
    )
    return references.groupBy("qualified_name").agg(F.count("*").alias("process_count"))


def find_dangling_references(
    processes: DataFrame, assets: DataFrame, columns: DataFrame
) -> DataFrame:
    """Return the inputs and outputs of active processes that do not resolve to an active asset or column."""
    catalog_entries = union_all(
        assets.select(
            F.lit(ASSET_PROCESS).alias("type_name"),
            F.col("qualified_name").alias("name"),
            "status",
        ),
        columns.select(
            F.lit(COLUMN_PROCESS).alias("type_name"),
            names.column_qualified_name().alias("name"),
            "status",
        ),
    )
    status_lookup = catalog_entries.groupBy("type_name", "name").agg(
        F.bool_or(is_active()).alias("is_live")
    )
    qns_by_side = F.create_map(
        F.lit("input"), "input_qns", F.lit("output"), "output_qns"
    )
    references = (
        processes.filter(is_active(ASSET_PROCESS, COLUMN_PROCESS))
        .select(
            "process_id", "type_name", F.explode(qns_by_side).alias("side", "names")
        )
        .withColumn("name", F.explode(F.array_distinct("names")))
        .filter(F.col("name").isNotNull())
    )
    reason = first_matching_label(
        {"unknown": F.col("is_live").isNull(), "inactive": ~F.col("is_live")}
    )
    checked_references = skew_join(
        references, status_lookup, ["type_name", "name"], "left"
    ).select(
        "process_id",
        "side",
        F.col("name").alias("referenced_qn"),
        "type_name",
        reason.alias("reason"),
    )
    return checked_references.filter(F.col("reason").isNotNull())
