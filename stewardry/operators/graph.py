"""Lineage graph traversals, implemented as iterative joins and aggregations.

An edge points from ``node`` to ``next``. A node is a ``struct<relay, name>``, where ``relay`` is 0 for
an asset or column. All other nodes are *relays*: virtual nodes, reached by edges of ``length`` 0, that
reduce edge count and skew:

* A process with many inputs and outputs becomes a relay, so its edge count is their sum, not their product.
* A hub (a node with a very high out-degree) points to one relay that fans out to further relays, which
  partition its successors so that no single task processes them all.

The changes from each pass are materialized to the shared directory, which keeps query plans short and limits
recomputation after an executor failure to that executor's tasks. All traversals run until convergence.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import repeat
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions.attributes import is_active
from stewardry.operators.relational import last_per_key, skew_join, union_all
from stewardry.sources.scratch import materialize, materialize_counting

DOWNSTREAM = "downstream"
UPSTREAM = "upstream"

# Maximum out-degree before a node's edges are split across relays.
FAN_OUT_LIMIT = 10_000

_EDGES_PER_NAME = 4
_HOPS_PER_PASS = 3
_PASSES_BEFORE_SHORTCUTS = 5
_SHORTCUT_DOUBLINGS = 20


class PropagationRule(NamedTuple):
    """A rule for propagating a value along edges.

    ``merge`` aggregates the values at a node and must be order-independent and idempotent, like ``min`` and
    ``bit_or``. ``carry`` is the value after traversing an edge, and may reference the edge's columns.
    """

    merge: Callable[[Column], Column]
    carry: Column


def hop_count_rule() -> PropagationRule:
    """Return the propagation rule for ``hops``, the shortest path length from the seed."""
    return PropagationRule(F.min, F.col("hops") + F.col("length"))


def node(name: Column, relay: Column | int = 0) -> Column:
    """Build the node struct for a qualified name."""
    return F.struct(F.lit(relay).cast("bigint").alias("relay"), name.alias("name"))


def is_relay() -> Column:
    """Return whether a row's ``node`` is a relay."""
    return F.col("node.relay") != 0


def resolve_node_names(df: DataFrame, output_column: str) -> DataFrame:
    """Drop relay rows and replace ``node`` with its qualified name in ``output_column``."""
    return (
        df.filter(~is_relay())
        .withColumn(output_column, F.col("node.name"))
        .drop("node")
    )


def links(processes: DataFrame, type_name: str) -> DataFrame:
    """Return active processes of the given type that produce edges, with their distinct ``inputs`` and ``outputs``."""
    cleaned = processes.filter(is_active(type_name)).select(
        "process_id",
        F.array_except("input_qns", F.array(F.lit(None))).alias("inputs"),
        F.array_except("output_qns", F.array(F.lit(None))).alias("outputs"),
    )
    return cleaned.filter((F.size("inputs") > 0) & (F.size("outputs") > 0))


def with_both_directions(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Emit each row once per ``direction``: unchanged for downstream, and with its endpoints swapped for upstream."""
    exploded = df.withColumn("direction", F.explode(F.lit([DOWNSTREAM, UPSTREAM])))
    is_upstream = F.col("direction") == UPSTREAM
    swaps = {src_column: dst_column, dst_column: src_column}
    return exploded.withColumns(
        {
            name: F.when(is_upstream, F.col(opposite)).otherwise(F.col(name))
            for name, opposite in swaps.items()
        }
    )


def build_edges(
    process_links: DataFrame,
    scope: Sequence[str] = (),
    fan_out_limit: int = FAN_OUT_LIMIT,
) -> DataFrame:
    """Build and materialize distinct edges from the output of ``links``. Each ``scope`` value is a separate graph."""
    inputs, outputs = (
        F.transform(side, lambda name: node(name)) for side in ("inputs", "outputs")
    )
    process_relay = F.array(node(F.col("process_id").cast("string"), relay=1))

    def build_edge_group(sources: Column, targets: Column, length: int) -> Column:
        return F.struct(
            sources.alias("starts"),
            targets.alias("ends"),
            F.lit(length).alias("length"),
        )

    needs_relay = F.least(F.size("inputs"), F.size("outputs")) > _EDGES_PER_NAME
    edge_groups = F.when(
        needs_relay,
        F.array(
            build_edge_group(inputs, process_relay, 0),
            build_edge_group(process_relay, outputs, 1),
        ),
    )
    edges = (
        process_links.select(
            *scope,
            F.inline(
                edge_groups.otherwise(F.array(build_edge_group(inputs, outputs, 1)))
            ),
        )
        .select(*scope, F.explode("starts").alias("node"), "ends", "length")
        .select(*scope, "node", F.explode("ends").alias("next"), "length")
    )
    return materialize(_split_hubs(edges.distinct(), scope, fan_out_limit))


def with_hub_relays(graph: DataFrame, pair_limit: int) -> DataFrame:
    """Insert a relay after each non-relay node whose in-degree times out-degree exceeds the limit, preserving paths."""
    endpoints = graph.select(
        F.posexplode(F.array("node", "next")).alias("enters", "node")
    )
    pair_count = F.sum("enters") * F.sum(1 - F.col("enters"))
    hubs = endpoints.filter(~is_relay()).groupBy("node").agg(pair_count.alias("pairs"))
    hubs, hub_count = materialize_counting(hubs.filter(F.col("pairs") > pair_limit))
    if not hub_count:
        return graph
    hub_relay = node(F.col("node.name"), relay=-1)
    source = F.when(F.col("pairs").isNull(), F.col("node")).otherwise(hub_relay)
    rerouted_edges = graph.join(hubs, "node", "left").withColumn("node", source)
    return materialize(
        union_all(
            rerouted_edges, hubs.withColumns({"next": hub_relay, "length": F.lit(0)})
        ).select(*graph.columns)
    )


def find_reachable_nodes(seeds: DataFrame, graph: DataFrame) -> DataFrame:
    """Return each distinct ``node`` reachable from any seed, including the seeds themselves."""
    visited = spread(
        seeds.select("node", F.lit(True).alias("seen")),
        graph,
        {"seen": PropagationRule(F.bool_or, F.col("seen"))},
    )
    return visited.drop("seen")


def spread(
    seeds: DataFrame,
    graph: DataFrame,
    rules: Mapping[str, PropagationRule],
    scope: Sequence[str] = (),
    goes_on: Column | None = None,
) -> DataFrame:
    """Propagate values from the seeds along the edges until convergence.

    ``seeds`` has a ``node``, the ``scope`` columns and one column per rule. Any other columns identify the
    origin, and values from different origins are not merged. The result has one row per origin and reached
    node, including relays and seeds. Rows where ``goes_on`` is false are not expanded, although a
    shortcut edge may bypass them.
    """
    key_columns = [name for name in seeds.columns if name not in rules]
    goes_on = F.lit(True) if goes_on is None else goes_on
    merge_exprs = [rule.merge(F.col(name)).alias(name) for name, rule in rules.items()]
    carry_exprs = {"node": F.col("next")} | {
        name: rule.carry for name, rule in rules.items()
    }
    has_changed = ~F.struct(*rules).eqNullSafe(F.col("known"))
    is_frontier = (F.struct(*rules) != F.col("passed_on")) & goes_on

    def merge_where(flag: str) -> Column:
        return F.struct(
            *(
                rule.merge(F.when(F.col(flag), F.col(name))).alias(name)
                for name, rule in rules.items()
            )
        )

    def expand(df: DataFrame, edges: DataFrame) -> DataFrame:
        return (
            df.filter(goes_on)
            .join(edges, [*scope, "node"])
            .withColumns(carry_exprs)
            .select(*seeds.columns)
        )

    previous_values = F.when(F.bool_or("is_stored"), merge_where("is_stored")).alias(
        "known"
    )
    deltas = []
    visited = seeds.withColumn("is_stored", F.lit(False))
    frontier = seeds
    for pass_edges in _iter_edges_with_shortcuts(graph, scope):
        for _ in range(_HOPS_PER_PASS - 1):
            frontier = (
                expand(frontier, pass_edges).groupBy(*key_columns).agg(*merge_exprs)
            )
            visited = union_all(visited, frontier)
        # A node stays in the frontier only if the last hop gave it a value that it has not yet propagated.
        messages = union_all(
            visited.withColumn("left", F.lit(True)), expand(frontier, pass_edges)
        )
        aggregated = messages.groupBy(*key_columns).agg(
            *merge_exprs, previous_values, merge_where("left").alias("passed_on")
        )
        delta = aggregated.filter(has_changed).select(
            *seeds.columns, is_frontier.alias("open")
        )
        delta, frontier_count = materialize_counting(delta, F.col("open"))
        deltas.append(delta.drop("open"))
        if not frontier_count:
            break
        visited = union_all(*deltas).withColumn("is_stored", F.lit(True))
        frontier = delta.filter("open").drop("open")
    return (
        deltas[0]
        if len(deltas) == 1
        else union_all(*deltas)
        .groupBy(*key_columns)
        .agg(*merge_exprs)
        .select(*seeds.columns)
    )


def find_connected_components(process_links: DataFrame) -> DataFrame:
    """Label each ``name`` with its ``root``, the smallest name in its connected component."""
    members = F.array_union("inputs", "outputs")
    grouped = process_links.select(
        F.array_min(members).alias("root"), members.alias("members")
    )
    edges = grouped.select(F.explode("members").alias("name"), "root")
    with_roots = (
        edges.select("name")
        .distinct()
        .join(resolve_component_roots(edges), "name", "left")
    )
    return with_roots.select("name", F.coalesce("root", "name").alias("root"))


def resolve_component_roots(edges: DataFrame) -> DataFrame:
    """Map each name to the smallest name in its component, given edges from a ``name`` to a smaller ``root``.

    Names can be of any orderable type, and the smallest in a component has no row. Alternates the large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
    number of passes is logarithmic in the path length.
    """
    name = F.col("name")
    root = F.col("root")
    min_root = F.col("least")

    def get_min_roots(df: DataFrame, key_alias: str) -> DataFrame:
        return df.groupBy(name.alias(key_alias)).agg(F.min("root").alias("least"))

    stars = edges.filter(name != root)
    changed_count = 1
    while changed_count:
        large_star = skew_join(
            stars, get_min_roots(stars, "root"), ["root"], "left"
        ).select(
            name,
            F.coalesce(min_root, root).alias("root"),
            min_root.isNotNull().alias("moved"),
        )
        small_star = skew_join(
            large_star, get_min_roots(large_star, "name"), ["name"]
        ).select(
            F.when(root == min_root, name).otherwise(root).alias("name"),
            min_root.alias("root"),
            (F.col("moved") | (root != min_root)).alias("moved"),
        )
        deduplicated = small_star.groupBy("name", "root").agg(
            F.bool_or("moved").alias("moved")
        )
        stars, changed_count = materialize_counting(deduplicated, F.col("moved"))
    return stars


def find_strongly_connected_components(graph: DataFrame) -> DataFrame:
    """Label each ``node`` that may be on a cycle with ``root``, the smallest node in its strongly connected component.

    Omitted nodes and singleton components are on no cycle other than a self-loop. After pruning dead
    ends, compute each node's smallest ancestor and smallest descendant. If they are the same node, it
    is the root. The remaining nodes can only share a cycle if both values match, so the search
    repeats on the edges between such nodes.
    """
    remaining_edges = graph.filter(F.col("node") != F.col("next"))
    components = [graph.select("node", F.col("next").alias("root")).limit(0)]
    while True:
        remaining_edges, edge_count = _prune_dead_ends(remaining_edges)
        if not edge_count:
            return union_all(*components)
        bidirectional_edges = with_both_directions(remaining_edges, "node", "next")
        seeds = bidirectional_edges.select(
            "direction", "node", F.col("node").alias("least")
        ).distinct()
        min_labels = spread(
            seeds,
            bidirectional_edges,
            {"least": PropagationRule(F.min, F.col("least"))},
            ["direction"],
        )
        node_labels = (
            min_labels.groupBy("node")
            .pivot("direction", [DOWNSTREAM, UPSTREAM])
            .agg(F.min("least"))
        )
        is_resolved = F.col(DOWNSTREAM) == F.col(UPSTREAM)
        components.append(
            node_labels.filter(is_resolved).select(
                "node", F.col(DOWNSTREAM).alias("root")
            )
        )

        unresolved = node_labels.filter(~is_resolved)
        outgoing_edges = skew_join(remaining_edges, unresolved, ["node"])
        targets = unresolved.withColumnRenamed("node", "next")
        remaining_edges = skew_join(
            outgoing_edges, targets, ["next", DOWNSTREAM, UPSTREAM]
        ).select(*graph.columns)


def _split_hubs(
    graph: DataFrame, scope: Sequence[str], fan_out_limit: int
) -> DataFrame:
    def build_relay(bucket: Column | int) -> Column:
        """Build a bucket's relay. Bucket 0 fans out to the rest. A stride of 2 avoids name/process relay collisions."""
        return node(F.col("node.name"), F.col("node.relay") + (bucket + 1) * 2)

    num_buckets = F.col("lanes")
    hubs = (
        graph.groupBy(*scope, "node")
        .agg(F.ceil(F.count("*") / fan_out_limit).alias("lanes"))
        .filter(num_buckets > 1)
    )
    source = F.when(num_buckets.isNull(), F.col("node")).otherwise(
        build_relay(F.pmod(F.xxhash64("next"), num_buckets) + 1)
    )
    rerouted_edges = skew_join(graph, hubs, [*scope, "node"], "left").withColumn(
        "node", source
    )

    bucket = F.col("lane")
    relay_edges = hubs.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_buckets))
    ).withColumns(
        {
            "node": F.when(bucket == 0, F.col("node")).otherwise(build_relay(0)),
            "next": build_relay(bucket),
            "length": F.lit(0),
        }
    )
    return union_all(rerouted_edges, relay_edges).select(*graph.columns)


def _iter_edges_with_shortcuts(
    graph: DataFrame, scope: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the edges for each pass indefinitely, adding shortcuts of doubling length for deep traversals.

    Uses pointer jumping from one chosen predecessor per node. Each shortcut represents an existing path,
    so results are unchanged, but a chain is traversed in a logarithmic number of passes.
    """
    yield from repeat(graph, _PASSES_BEFORE_SHORTCUTS)
    edges = graph.filter(F.col("node") != F.col("next")).select(
        *scope, "node", "next", "length"
    )
    shortcuts = last_per_key(edges, [*scope, "next"], ["node"])
    for _ in range(_SHORTCUT_DOUBLINGS):
        predecessors = shortcuts.select(
            *scope,
            F.col("next").alias("node"),
            F.struct("node", "length").alias("earlier"),
        )
        doubled = skew_join(shortcuts, predecessors, [*scope, "node"]).select(
            *scope,
            "earlier.node",
            "next",
            (F.col("earlier.length") + F.col("length")).alias("length"),
        )
        shortcuts = materialize(doubled)
        graph = union_all(graph, shortcuts)
        yield graph
    yield from repeat(graph)


def _prune_dead_ends(graph: DataFrame) -> tuple[DataFrame, int]:
    """Drop edges with no predecessor or no successor, repeating while a pass removes at least 10% of the edges."""
    previous_count = math.inf
    while True:
        nodes_with_incoming = graph.select(F.col("next").alias("node")).distinct()
        nodes_with_outgoing = graph.select(F.col("node").alias("next")).distinct()
        inner_edges = skew_join(
            skew_join(graph, nodes_with_incoming, ["node"], "left_semi"),
            nodes_with_outgoing,
            ["next"],
            "left_semi",
        )
        graph, edge_count = materialize_counting(inner_edges)
        if not 0 < edge_count <= 0.9 * previous_count:
            return graph, edge_count
        previous_count = edge_count
