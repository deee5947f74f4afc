"""Propagate classifications through the lineage graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stewardry.functions import names, pii_names
from stewardry.functions.attributes import ASSET_PROCESS, COLUMN_PROCESS, is_active
from stewardry.operators import graph
from stewardry.operators.classification import RATING_COLUMNS
from stewardry.operators.relational import last_per_key, skew_join, union_all
from stewardry.session import disable_auto_broadcast
from stewardry.sources.schemas import OBJECT_KEY
from stewardry.sources.scratch import materialize, materialize_counting

# A process is *wide* if its input and output counts both exceed this. Its inputs and outputs are never cross joined.
WIDE_PROCESS_THRESHOLD = 16

_INHERITED_COLUMNS = ["has_pii", "pii_types", *RATING_COLUMNS, "confidence"]
_ENDPOINT_COLUMNS = ("inputs", "outputs")
_TRAVERSAL_KEY = ["process_id", "direction"]
_ORIGIN_ORDERINGS = {"last": OBJECT_KEY, "most_sensitive": ["rank", *OBJECT_KEY]}


class PiiNeighbors:
    """One-hop lineage neighbors of the objects that contain PII (the *origins*).

    ``classified_objects`` must include ``qualified_name``. For a wide process, only the top two origins in
    each ordering are joined to the opposite side, which is enough to select the origin that each neighbor
    inherits from. The rest only contribute to counts, computed once for all nodes that share the same
    wide processes. The cost therefore scales with the sum of a process's inputs and outputs, not their product.
    """

    def __init__(
        self,
        classified_objects: DataFrame,
        processes: DataFrame,
        assets: DataFrame,
        wide_threshold: int = WIDE_PROCESS_THRESHOLD,
    ) -> None:
        rank = pii_names.level_rank(F.col("sensitivity_level")).alias("rank")
        name = F.col("qualified_name").alias("name")
        self._origins = classified_objects.filter("has_pii").select(
            *OBJECT_KEY, name, rank, *_INHERITED_COLUMNS
        )
        self._targets = assets.filter(is_active()).select(
            "asset_id", F.col("qualified_name").alias("other")
        )
        self._live = self._targets.select(
            "other", F.lit(True).alias("is_live")
        ).distinct()

        links = graph.links(processes, ASSET_PROCESS)
        is_wide = F.least(*map(F.size, _ENDPOINT_COLUMNS)) > wide_threshold
        self._passages = graph.with_both_directions(links, *_ENDPOINT_COLUMNS)
        wide_links, self._wide_count = materialize_counting(links.filter(is_wide))
        self._wide = graph.with_both_directions(
            wide_links, *_ENDPOINT_COLUMNS
        ).withColumn("passage", F.struct(*_TRAVERSAL_KEY))
        narrow_links = graph.with_both_directions(
            links.filter(~is_wide), *_ENDPOINT_COLUMNS
        ).withColumn("name", F.explode("inputs"))
        pairs = skew_join(
            narrow_links, self._origins, ["name"], "left_semi"
        ).withColumn("other", F.explode("outputs"))
        pair_cols = ["name", "direction", "other"]
        if self._wide_count:
            pairs = pairs.select(*pair_cols).union(
                self._leaders().join(self._side("outputs", "other"), "passage")[
                    pair_cols
                ]
            )
        distinct_pairs = (
            pairs.select(*pair_cols).filter(F.col("name") != F.col("other")).distinct()
        )
        with disable_auto_broadcast(assets.sparkSession):
            self._pairs = materialize(self._with_liveness(distinct_pairs))

    def failures(self) -> tuple[DataFrame, DataFrame]:
        """Return the neighbors that are not active assets, and their origins, keyed by ``process_id`` and ``direction``.

        To list all failed pairs, join the two DataFrames on these keys, drop self-pairs and deduplicate.
        """
        inputs = self._passages.select(
            *_TRAVERSAL_KEY, F.explode("inputs").alias("name")
        )
        outputs = self._passages.select(
            *_TRAVERSAL_KEY, F.explode("outputs").alias("other")
        )
        origins = materialize(
            skew_join(inputs, self._origins.select(*OBJECT_KEY, "name"), ["name"])
        )
        unresolved = materialize(self._with_liveness(outputs).filter(~F.col("is_live")))
        neighbor_qn = F.col("other").alias("neighbor_qn")
        qualified_name = F.col("name").alias("qualified_name")
        return (
            _filter_with_other_neighbor(unresolved, "other", origins, "name").select(
                *_TRAVERSAL_KEY, neighbor_qn
            ),
            _filter_with_other_neighbor(origins, "name", unresolved, "other").select(
                *_TRAVERSAL_KEY, *OBJECT_KEY, qualified_name
            ),
        )

    def inherited(self, strategy: str = "last") -> DataFrame:
        """Return the classification that each active neighbor inherits from its ``last`` or ``most_sensitive`` origin.

        The last origin by bucket and key may not be the most sensitive; ``max_sensitivity`` reports the highest level.
        """
        is_downstream = F.col("direction") == graph.DOWNSTREAM
        candidates = (
            self._pairs.filter("is_live")
            .join(self._origins, "name")
            .withColumn("is_fed", is_downstream)
        )
        selected = last_per_key(
            last_per_key(candidates, ["other", *OBJECT_KEY], ["is_fed"]),
            ["other"],
            _ORIGIN_ORDERINGS[strategy],
            F.count("*").alias("origin_count"),
            pii_names.level_name(F.max("rank")).alias("max_sensitivity"),
        )
        if self._wide_count:
            wide_origins = self._side("inputs", "name").join(
                self._origins.select("name", *OBJECT_KEY), "name"
            )
            unpaired_counts = _count_unpaired_neighbors(
                self._side("outputs", "other"),
                wide_origins,
                candidates,
                "other",
                ["name", *OBJECT_KEY],
                [],
            )
            total = F.col("origin_count") + F.zeroifnull("count")
            selected = selected.join(unpaired_counts, "other", "left").withColumn(
                "origin_count", total
            )
        return self._targets.join(
            selected.withColumnRenamed("name", "origin_qn"), "other"
        ).select(
            "asset_id",
            "origin_qn",
            "direction",
            *_INHERITED_COLUMNS,
            "origin_count",
            "max_sensitivity"
        )

    def counts(self) -> DataFrame:
        """Count each origin's neighbors by direction and by whether they can be updated."""
        group_cols = ["direction", "is_live"]
        partial_counts = self._pairs.select(
            "name", *group_cols, F.lit(1).alias("count")
        )
        if self._wide_count:
            inputs = self._side("inputs", "name")
            outputs = self._with_liveness(self._side("outputs", "other"))
            partial_counts = union_all(
                partial_counts,
                _count_unpaired_neighbors(
                    inputs,
                    outputs,
                    self._pairs,
                    "name",
                    ["other", *group_cols],
                    group_cols,
                ),
            )
        conditions = {
            "upstream_count": F.col("direction") == graph.UPSTREAM,
            "downstream_count": F.col("direction") == graph.DOWNSTREAM,
            "propagated_to": F.col("is_live"),
            "failed": ~F.col("is_live"),
        }
        aggregations = (
            F.sum(F.when(condition, F.col("count"))).alias(name)
            for name, condition in conditions.items()
        )
        neighbor_counts = self._origins.join(
            partial_counts.groupBy("name").agg(*aggregations).hint("merge"),
            "name",
            "left",
        )
        return neighbor_counts.select(
            *OBJECT_KEY, F.col("name").alias("qualified_name"), *conditions
        ).fillna(0)

    def _side(self, endpoint_col: str, output_col: str) -> DataFrame:
        """Explode the inputs or outputs of each wide process, keyed by ``passage`` (process ID and direction)."""
        return self._wide.select(
            "passage", "direction", F.explode(endpoint_col).alias(output_col)
        )

    def _leaders(self) -> DataFrame:
        """Return the top two origins per ``passage`` and ordering, since the first may be the neighbor itself."""
        grouped_origins = (
            self._side("inputs", "name")
            .join(self._origins, "name")
            .groupBy("passage", "name")
        )
        sort_keys = grouped_origins.agg(
            *(
                F.max(F.struct(*order_cols)).alias(strategy)
                for strategy, order_cols in _ORIGIN_ORDERINGS.items()
            )
        )
        row_numbers = (
            F.row_number().over(Window.partitionBy("passage").orderBy(F.desc(strategy)))
            for strategy in _ORIGIN_ORDERINGS
        )
        return (
            sort_keys.withColumn("place", F.least(*row_numbers))
            .filter(F.col("place") <= 2)
            .select("passage", "name")
        )

    def _with_liveness(self, df: DataFrame) -> DataFrame:
        return skew_join(df, self._live, ["other"], "left").fillna(False, ["is_live"])


def compute_effective_sensitivity(assets: DataFrame, processes: DataFrame) -> DataFrame:
    """Return the highest stored sensitivity of each active asset and its upstream assets, with the origin if inherited."""
    stored_rank = pii_names.level_rank(F.col("pii_metadata.sensitivity_level"))
    own_rank = F.greatest(
        F.when(F.col("pii_metadata.has_pii") == "Yes", stored_rank), F.lit(1)
    )
    ranked_assets = assets.filter(is_active()).select(
        "asset_id", "qualified_name", own_rank.alias("own_rank")
    )

    # Negate the rank so that min() picks the highest level, breaking ties by the lowest asset ID.
    sort_key = F.struct((-F.col("own_rank")).alias("negated_rank"), "asset_id")
    seeds = ranked_assets.filter(F.col("own_rank") > 1).select(
        graph.node(F.col("qualified_name")).alias("node"), sort_key.alias("claim")
    )
    edges = graph.build_edges(graph.links(processes, ASSET_PROCESS))
    propagated = graph.spread(
        seeds, edges, {"claim": graph.PropagationRule(F.min, F.col("claim"))}
    )

    effective_rank = F.greatest("own_rank", -F.col("claim.negated_rank"))
    is_raised = effective_rank > F.col("own_rank")
    return ranked_assets.join(
        graph.resolve_node_names(propagated, "qualified_name"), "qualified_name", "left"
    ).select(
        "asset_id",
        pii_names.level_name(F.col("own_rank")).alias("own_level"),
        pii_names.level_name(effective_rank).alias("effective_level"),
        is_raised.alias("raised"),
        F.when(is_raised, F.col("claim.asset_id")).alias("origin_asset_id"),
    )


def find_inherited_pii_types(columns: DataFrame, processes: DataFrame) -> DataFrame:
    """Return the active columns that inherit an upstream PII type not detected from their own name."""
    active_columns = columns.filter(is_active()).withColumn(
        "qualified_name", names.column_qualified_name()
    )
    own_bits = pii_names.detect_type_bits("column_name")
    seeds = active_columns.filter(pii_names.is_sensitive("column_name")).select(
        graph.node(F.col("qualified_name")).alias("node"), own_bits.alias("bits")
    )
    edges = graph.build_edges(graph.links(processes, COLUMN_PROCESS))
    propagated = graph.spread(
        materialize(seeds),
        edges,
        {"bits": graph.PropagationRule(F.bit_or, F.col("bits"))},
    )

    inherited_bits = F.col("bits").bitwiseAND(F.bitwise_not("own_bits"))
    pii_columns = active_columns.join(
        graph.resolve_node_names(propagated, "qualified_name"), "qualified_name"
    ).withColumn("own_bits", own_bits)
    return pii_columns.filter(inherited_bits != 0).select(
        "column_id",
        "table_qn",
        "column_name",
        pii_names.decode_type_bits(F.col("own_bits")).alias("own_types"),
        pii_names.decode_type_bits(inherited_bits).alias("inherited_types"),
    )


def _filter_with_other_neighbor(
    nodes: DataFrame, node_col: str, neighbors: DataFrame, neighbor_col: str
) -> DataFrame:
    """Keep the nodes that have a neighbor other than themselves for the same process and direction."""
    neighbor_bounds = neighbors.groupBy(*_TRAVERSAL_KEY).agg(
        F.min(neighbor_col).alias("least"), F.max(neighbor_col).alias("greatest")
    )
    return skew_join(nodes, neighbor_bounds, _TRAVERSAL_KEY).filter(
        (F.col(node_col) != F.col("least")) | (F.col(node_col) != F.col("greatest"))
    )


def _count_unpaired_neighbors(
    nodes: DataFrame,
    neighbors: DataFrame,
    existing_pairs: DataFrame,
    node_col: str,
    neighbor_cols: list[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Count each node's distinct neighbors across wide processes, grouped by ``group_cols``.

    Excludes the node itself and its neighbors in ``existing_pairs``. Nodes with the same set of ``passage``
    keys share a ``route``, whose neighbors are computed once.
    """
    traversals_by_node = nodes.groupBy(node_col).agg(
        F.sort_array(F.collect_set("passage")).alias("passages")
    )
    routes = traversals_by_node.groupBy("passages").agg(F.min(node_col).alias("route"))
    node_routes = materialize(
        skew_join(traversals_by_node, routes, ["passages"]).drop("passages")
    )
    route_traversals = routes.select("route", F.explode("passages").alias("passage"))
    route_neighbors = materialize(
        route_traversals.join(neighbors, "passage")
        .select("route", *neighbor_cols)
        .distinct()
    )

    total_counts = skew_join(
        node_routes, route_neighbors.groupBy("route", *group_cols).count(), ["route"]
    )
    already_paired = (
        existing_pairs.select(node_col, *neighbor_cols)
        .distinct()
        .join(node_routes, node_col)
        .join(route_neighbors, ["route", *neighbor_cols])
    )
    self_pairs = node_routes.withColumn(neighbor_cols[0], F.col(node_col)).join(
        route_neighbors, ["route", neighbor_cols[0]]
    )
    partial_counts = union_all(
        total_counts,
        union_all(already_paired, self_pairs).withColumn("count", F.lit(-1)),
    )
    return partial_counts.groupBy(node_col, *group_cols).agg(
        F.sum("count").alias("count")
    )
