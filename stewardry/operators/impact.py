"""Impact analysis: dependency queries that traverse the lineage graph.

Paths may pass through deleted and uncataloged nodes, and may contain cycles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions import names
from stewardry.functions.attributes import (
    ASSET_PROCESS,
    COLUMN_PROCESS,
    DASHBOARD,
    DELETED,
    OBJECT,
    TABLE,
    is_active,
    is_type,
)
from stewardry.functions.text import first_matching_label, trimmed
from stewardry.operators import graph
from stewardry.operators.column_lineage import get_keyed_columns
from stewardry.operators.fuzzy_match import FuzzyMatch
from stewardry.operators.relational import skew_join, union_all
from stewardry.sources.schemas import OBJECT_KEY
from stewardry.sources.scratch import materialize

# A node with more predecessor-successor pairs than this is a hub. Origins share the traversal downstream of it.
RELAY_PAIR_LIMIT = 256


def find_neighborhoods(
    assets: DataFrame, processes: DataFrame, depth: int
) -> DataFrame:
    """Return the qualified names within ``depth`` hops upstream and downstream of each active object."""
    bidirectional_links = graph.with_both_directions(
        graph.links(processes, ASSET_PROCESS), "inputs", "outputs"
    )
    directions = F.explode(F.lit([graph.DOWNSTREAM, graph.UPSTREAM]))
    reachable = graph.spread(
        _build_seeds(assets.filter(is_active(OBJECT))).withColumn(
            "direction", directions
        ),
        graph.build_edges(bidirectional_links, ["direction"]),
        {"hops": graph.hop_count_rule()},
        scope=["direction"],
        goes_on=F.col("hops") < depth,
    )
    related = graph.resolve_node_names(reachable, "related_qn").filter(
        F.col("hops").between(1, depth)
    )
    return related.select(
        F.col("origin").alias("asset_id"), "direction", "related_qn", "hops"
    )


def count_dependants(
    assets: DataFrame,
    processes: DataFrame,
    fan_out_limit: int = graph.FAN_OUT_LIMIT,
    gate_pairs: int = RELAY_PAIR_LIMIT,
) -> DataFrame:
    """Count the active assets and dashboards downstream of each active table, and report the maximum hop count."""
    tables = assets.filter(is_active(TABLE))
    active_nodes = assets.filter(is_active()).select(
        _node().alias("node"), F.col("type_name").alias("kind")
    )
    edges = graph.build_edges(
        graph.links(processes, ASSET_PROCESS), fan_out_limit=fan_out_limit
    )
    counts = (
        _count_reachable(
            _build_seeds(tables), graph.with_hub_relays(edges, gate_pairs), active_nodes
        )
        .groupBy(F.col("origin").alias("asset_id"))
        .agg(
            F.sum("count").alias("downstream_assets"),
            _count_of(DASHBOARD).alias("downstream_dashboards"),
            F.max("hops").alias("max_hops"),
        )
    )
    return tables.select("asset_id").join(counts, "asset_id", "left").fillna(0)


def find_dashboard_sources(
    assets: DataFrame, processes: DataFrame, source_connection: str
) -> DataFrame:
    """Pair each dashboard with its upstream source tables, flagging whether any path passes through an object.

    The traversal starts from the smaller of the two sets and visits only nodes that can reach the other set.
    """
    endpoint_filters = {
        "source_asset_id": is_active(TABLE)
        & (F.col("connection_name") == source_connection),
        "dashboard_id": is_active(DASHBOARD),
    }
    endpoint_counts = assets.agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in endpoint_filters.items()
        )
    ).first()
    start_col, target_col = sorted(
        endpoint_filters, key=lambda name: endpoint_counts[name]
    )
    links = graph.links(processes, ASSET_PROCESS)
    edges = graph.build_edges(
        links.toDF("process_id", "outputs", "inputs")
        if start_col == "dashboard_id"
        else links
    )
    targets = assets.filter(endpoint_filters[target_col]).select(
        _node().alias("node"), F.col("asset_id").alias(target_col)
    )
    candidate_nodes = graph.find_reachable_nodes(
        targets,
        edges.select(
            F.col("next").alias("node"), F.col("node").alias("next"), "length"
        ),
    )

    objects = assets.filter(is_type(OBJECT)).select(
        _node().alias("next"), F.lit(True).alias("enters_object")
    )
    edges = skew_join(
        edges.join(candidate_nodes.toDF("next"), "next"),
        objects.distinct(),
        ["next"],
        "left",
    )
    rules = {
        "hops": graph.hop_count_rule(),
        "via_object": graph.PropagationRule(
            F.bool_or, F.col("via_object") | F.col("enters_object").isNotNull()
        ),
    }
    seeds = _build_seeds(assets.filter(endpoint_filters[start_col])).withColumn(
        "via_object", F.lit(False)
    )
    reachable = graph.spread(seeds, materialize(edges), rules).filter(F.col("hops") > 0)
    endpoint_pairs = reachable.withColumnRenamed("origin", start_col).join(
        targets, "node"
    )
    return endpoint_pairs.select(
        "dashboard_id", "source_asset_id", "hops", "via_object"
    )


def find_dropped_column_dependants(
    columns: DataFrame, processes: DataFrame
) -> DataFrame:
    """Pair each deleted column with the active columns downstream of it."""
    qualified_columns = columns.withColumn(
        "qualified_name", names.column_qualified_name()
    )
    downstream = _find_downstream(
        _build_seeds(qualified_columns.filter(F.col("status") == DELETED), "column_id"),
        processes,
        COLUMN_PROCESS,
    )
    return skew_join(
        downstream, qualified_columns.filter(is_active()), ["qualified_name"]
    ).select(
        F.col("origin").alias("dropped_column_id"),
        F.col("column_id").alias("affected_column_id"),
        F.col("table_qn").alias("affected_table_qn"),
        "hops",
    )


def find_drift_dependants(
    drift: DataFrame, columns: DataFrame, processes: DataFrame
) -> DataFrame:
    """Match each removed or retyped file column to its warehouse column and count downstream columns and other tables.

    ``drift`` holds rows from ``catalog.detect_schema_drift`` with their object's ``warehouse_qn``. ``match_kind``
    is ``exact`` or ``similar`` when a warehouse column matches by trimmed name, and ``no_table`` or
    ``no_column`` otherwise.
    """
    breaking_changes = materialize(drift.filter(F.col("change_kind") != "added"))
    active_columns = columns.filter(is_active()).withColumn(
        "qualified_name", names.column_qualified_name()
    )
    trimmed_columns = active_columns.withColumns(
        {
            "warehouse_column": F.col("column_name"),
            "column_name": trimmed("column_name"),
        }
    )
    headers = breaking_changes.groupBy(*OBJECT_KEY, "warehouse_qn").agg(
        F.collect_list("column_key").alias("header")
    )
    column_matches = (
        FuzzyMatch(headers, trimmed_columns)
        .pairs()
        .withColumnRenamed("file_column", "column_key")
    )
    first_column = F.min_by(
        F.struct("column_id", "warehouse_column", "qualified_name"), "position"
    )
    column_lookup = (
        get_keyed_columns(trimmed_columns)
        .groupBy("table_qn", "column_key")
        .agg(first_column)
        .toDF("warehouse_qn", "table_column", "fed")
    )
    matched_changes = breaking_changes.join(
        column_matches, [*OBJECT_KEY, "column_key"], "left"
    )
    unmatched_reasons = {
        "no_table": F.col("warehouse_qn").isNull(),
        "no_column": F.col("table_column").isNull(),
    }
    match_kind = F.coalesce(
        first_matching_label(unmatched_reasons), "match_type"
    ).alias("match_kind")
    resolved_changes = skew_join(
        matched_changes, column_lookup, ["warehouse_qn", "table_column"], "left"
    )
    resolved_changes = materialize(
        resolved_changes.select(
            *OBJECT_KEY, "column_key", "change_kind", match_kind, "fed.*"
        )
    )

    # Add a zero-length edge from each column to its table, so each table is counted once like any other node.
    table_node = graph.node(F.col("table_qn"))
    edges = graph.build_edges(graph.links(processes, COLUMN_PROCESS))
    table_edges = active_columns.select(
        _node().alias("node"), table_node.alias("next"), F.lit(0).alias("length")
    )
    active_nodes = union_all(
        active_columns.select(_node().alias("node"), F.lit("column").alias("kind")),
        active_columns.select(
            table_node.alias("node"), F.lit(TABLE).alias("kind")
        ).distinct(),
    )
    seeds = _build_seeds(
        resolved_changes.dropna(subset="column_id"), "column_id"
    ).distinct()
    reachable_counts = _count_reachable(
        seeds,
        materialize(
            union_all(graph.with_hub_relays(edges, RELAY_PAIR_LIMIT), table_edges)
        ),
        active_nodes,
    )
    dependant_counts = reachable_counts.groupBy(F.col("origin").alias("column_id")).agg(
        _count_of("column").alias("dependant_columns"),
        _count_of(TABLE).alias("dependant_tables"),
    )
    impact = skew_join(
        resolved_changes.drop("qualified_name"), dependant_counts, ["column_id"], "left"
    )
    return impact.fillna(0, ["dependant_columns", "dependant_tables"])


def find_components(processes: DataFrame) -> DataFrame:
    """Label each node in the table-level lineage with its connected component's minimum qualified name and size."""
    components = graph.find_connected_components(graph.links(processes, ASSET_PROCESS))
    return skew_join(components, components.groupBy("root").count(), ["root"]).select(
        F.col("name").alias("qualified_name"),
        F.col("root").alias("component_qn"),
        F.col("count").alias("component_size"),
    )


def find_cycles(processes: DataFrame) -> DataFrame:
    """Return each node on a cycle, with its strongly connected component's minimum qualified name and size."""
    links = graph.links(processes, ASSET_PROCESS)
    members = graph.resolve_node_names(
        graph.find_strongly_connected_components(graph.build_edges(links)),
        "qualified_name",
    )
    cycle_sizes = members.groupBy("root").count().filter(F.col("count") > 1)
    self_loops = links.select(
        F.explode(F.array_intersect("inputs", "outputs")).alias("qualified_name"),
        F.lit(True).alias("direct"),
    )
    cyclic_nodes = skew_join(members, cycle_sizes, ["root"]).join(
        self_loops.distinct(), "qualified_name", "full"
    )
    return cyclic_nodes.select(
        "qualified_name",
        F.coalesce("root.name", "qualified_name").alias("cycle_qn"),
        F.coalesce("count", F.lit(1)).alias("cycle_size"),
        F.col("direct").isNotNull().alias("has_self_loop"),
    )


def _node() -> Column:
    return graph.node(F.col("qualified_name"))


def _build_seeds(df: DataFrame, id_column: str = "asset_id") -> DataFrame:
    return df.select(
        F.col(id_column).alias("origin"), _node().alias("node"), F.lit(0).alias("hops")
    )


def _find_downstream(
    seeds: DataFrame, processes: DataFrame, type_name: str
) -> DataFrame:
    """Return every ``qualified_name`` downstream of each ``origin``, excluding itself, with its distance in ``hops``."""
    reachable = graph.spread(
        seeds,
        graph.build_edges(graph.links(processes, type_name)),
        {"hops": graph.hop_count_rule()},
    )
    return graph.resolve_node_names(reachable, "qualified_name").filter(
        F.col("hops") > 0
    )


def _count_of(kind: str) -> Column:
    return F.sum(F.when(F.col("kind") == kind, F.col("count")))


def _count_reachable(
    seeds: DataFrame, edges: DataFrame, active_nodes: DataFrame
) -> DataFrame:
    """Return partial counts of the active nodes reachable from each ``origin``, by ``hops`` and ``kind``.

    Each origin's traversal stops at the first relay nodes. Nodes beyond them are counted once for all origins
    that reach the same relays at the same distances, avoiding a cross join of a hub's upstream and downstream nodes.
    """
    visited = graph.spread(
        seeds, edges, {"hops": graph.hop_count_rule()}, goes_on=~graph.is_relay()
    )
    counts = skew_join(visited, active_nodes, ["node"]).withColumn("count", F.lit(1))
    relays = visited.filter(graph.is_relay())
    if not relays.isEmpty():
        counts = _add_counts_beyond_relays(counts, relays, edges, active_nodes)
    return counts.filter(F.col("hops") > 0)


def _add_counts_beyond_relays(
    local_counts: DataFrame,
    relays: DataFrame,
    edges: DataFrame,
    active_nodes: DataFrame,
) -> DataFrame:
    """Add the nodes beyond each origin's relays to ``local_counts``, aggregating by origin, distance and kind.

    Origins that reach the same relays at the same distances share a ``route``, which is traversed once. A node
    reached both locally and through the route is deduplicated by subtracting it at the longer distance.
    """
    relays_by_origin = relays.groupBy("origin").agg(
        F.sort_array(F.collect_list(F.struct("node", "hops"))).alias("gates")
    )
    routes = relays_by_origin.groupBy("gates").agg(F.min("origin").alias("route"))
    origin_routes = materialize(
        skew_join(relays_by_origin, routes, ["gates"]).drop("gates")
    )
    route_nodes = graph.spread(
        routes.select("route", F.inline("gates")),
        edges,
        {"hops": graph.hop_count_rule()},
    )

    route_counts = (
        skew_join(route_nodes, active_nodes, ["node"])
        .groupBy("route", "hops", "kind")
        .count()
    )
    route_distances = route_nodes.withColumnRenamed("hops", "route_hops")
    duplicates = skew_join(
        skew_join(local_counts, origin_routes, ["origin"]),
        route_distances,
        ["route", "node"],
    )
    corrections = duplicates.withColumns(
        {"hops": F.greatest("hops", "route_hops"), "count": F.lit(-1)}
    )
    partial_counts = union_all(
        local_counts, skew_join(origin_routes, route_counts, ["route"]), corrections
    )
    net_counts = partial_counts.groupBy("origin", "hops", "kind").agg(
        F.sum("count").alias("count")
    )
    return net_counts.filter(F.col("count") > 0)
