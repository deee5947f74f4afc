"""Job that rebuilds a connection's stored lineage."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import views
from stewardry.functions.attributes import is_active
from stewardry.functions.text import first_matching_label
from stewardry.operators import column_lineage, lineage_upkeep, table_lineage
from stewardry.settings import DEFAULTS, Settings
from stewardry.sources.estate import Estate
from stewardry.sources.schemas import OBJECT_KEY


class RebuildResult(NamedTuple):
    """Output of a rebuild: each object's matched tables, the column links, and the persisted lineage processes."""

    matches: DataFrame
    links: DataFrame
    processes: DataFrame


def lineage_rebuild(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replace the source connection's table and column lineage with lineage recomputed by name matching.

    Writes ``lineage_processes``, the removed process count to ``lineage_removals``, and unmatched objects
    to ``lineage_skipped_objects``. Returns all active processes, labeled ``kept`` or ``new``.
    """
    estate = Estate(spark, data_dir, settings)
    is_new = F.col("connection_qn") == settings.lineage_connection
    active_processes = rebuild_lineage(
        estate, views.get_objects_with_qualified_names(estate)
    ).processes.filter(is_active())
    return active_processes.select(
        first_matching_label({"new": is_new}, "kept").alias("origin"),
        F.when(~is_new, F.col("process_id")).alias("process_id"),
        "type_name",
        "process_name",
        "connection_qn",
        *lineage_upkeep.input_output_lists(),
    )


def rebuild_lineage(estate: Estate, objects: DataFrame) -> RebuildResult:
    """Rebuild and overwrite the lineage of reconciled objects. ``objects`` must include headers.

    The old processes are replaced in a single write, so readers never see partial lineage.
    """
    connection = estate.settings.lineage_connection
    object_headers = objects.select(*OBJECT_KEY, "qualified_name", "header")
    matches = estate.store(
        "lineage_matches",
        table_lineage.match_tables(object_headers, estate.assets, estate.settings),
    )
    links = estate.store(
        "column_links", column_lineage.column_links(matches, estate.columns)
    )

    skipped_objects = matches.filter(~table_lineage.has_both_tables())
    estate.store(
        "lineage_skipped_objects",
        skipped_objects.select(*OBJECT_KEY, "table_name", "outcome"),
    )
    removed_processes = estate.processes.filter(
        lineage_upkeep.is_replaceable(connection)
    )
    estate.store(
        "lineage_removals",
        removed_processes.agg(F.count("*").alias("removed_processes")),
    )

    lineage = lineage_upkeep.replace_connection_lineage(
        estate.processes,
        table_lineage.build_table_processes(matches, connection),
        column_lineage.build_column_processes(links),
        estate.settings,
    )
    return RebuildResult(matches, links, estate.store("lineage_processes", lineage))
