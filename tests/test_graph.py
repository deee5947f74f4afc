"""Test graph traversals against a pure Python breadth-first search."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stewardry import Estate, views
from stewardry.operators import graph, impact
from stewardry.operators.propagation import PiiNeighbors
from stewardry.plans.classifying import propagate
from tests.support import SOURCE, path_of, rows_moved, collect_sorted_tuples


@pytest.fixture(params=[1, 2])
def tangle(request, spark, small):
    """Return the processes and edges of a random lineage graph with cycles, a hub and one many-to-many process."""
    rng = random.Random(request.param)
    names = [f"n{i:02}" for i in range(60)]
    process_specs = [([rng.choice(names)], [rng.choice(names)]) for _ in range(45)]
    process_specs += [
        ([name], [names[i + 1 if i % 3 < 2 else i - 2]])
        for i, name in enumerate(names[:15])
    ]
    process_specs += [
        ([names[20]], rng.sample(names[30:], 12)),
        (rng.sample(names, 5), rng.sample(names, 6)),
    ]
    for inputs, outputs in process_specs:
        small.process(inputs, outputs)
    edges = {
        (src, dst)
        for inputs, outputs in process_specs
        for src in inputs
        for dst in outputs
    }
    return Estate(spark, small.write()).processes, edges


def compute_hop_distances(edges):
    """Return the shortest hop count from each node to every reachable node, including itself."""
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    distances = {}
    for origin in {name for edge in edges for name in edge}:
        hops, queue = {origin: 0}, [origin]
        for name in queue:
            for successor in successors[name] - hops.keys():
                hops[successor] = hops[name] + 1
                queue.append(successor)
        distances[origin] = hops
    return distances


@pytest.mark.parametrize("depth", [2, 99])
def test_virtual_nodes_preserve_hop_distances(spark, tangle, depth):
    processes_df, edges = tangle
    expected = compute_hop_distances(edges)
    edges_df = graph.build_edges(graph.links(processes_df, "Process"), fan_out_limit=3)
    origins_df = spark.createDataFrame(
        [(name, 0) for name in expected], "origin string, hops int"
    )
    seeds_df = origins_df.withColumn("node", graph.node(F.col("origin")))
    reached_df = graph.spread(
        seeds_df,
        edges_df,
        {"hops": graph.hop_count_rule()},
        goes_on=F.col("hops") < depth,
    )
    assert sorted(
        collect_sorted_tuples(
            graph.resolve_node_names(reached_df, "name"), "origin", "name", "hops"
        )
    ) == sorted(
        (origin, name, hops)
        for origin, reachable in expected.items()
        for name, hops in reachable.items()
        if hops <= depth
    )


@pytest.mark.parametrize("fan_out_limit", [1, 3])
def test_shared_hub_traversals_preserve_dependant_counts(
    spark, small, tangle, fan_out_limit
):
    processes_df, edges = tangle
    distances = compute_hop_distances(edges)
    asset_types = {
        name: ("Table", "Table", "Dashboard", None)[int(name[1:]) % 4]
        for name in distances
    }
    asset_ids = {
        name: small.asset(name, asset_type)["asset_id"]
        for name, asset_type in asset_types.items()
        if asset_type
    }

    def build_expected_row(table):
        downstream = {
            name: hops
            for name, hops in distances[table].items()
            if hops and asset_types[name]
        }
        return (
            asset_ids[table],
            len(downstream),
            sum(asset_types[name] == "Dashboard" for name in downstream),
            max(downstream.values(), default=0),
        )

    counts_df = impact.count_dependants(
        Estate(spark, small.write()).assets, processes_df, fan_out_limit, gate_pairs=2
    )
    assert sorted(collect_sorted_tuples(counts_df)) == sorted(
        build_expected_row(name)
        for name, asset_type in asset_types.items()
        if asset_type == "Table"
    )


def test_cycles_match_strongly_connected_components(tangle):
    processes_df, edges = tangle
    distances = compute_hop_distances(edges)
    components = {
        name: [other for other in reachable if name in distances[other]]
        for name, reachable in distances.items()
    }
    assert sorted(collect_sorted_tuples(impact.find_cycles(processes_df))) == sorted(
        (name, min(component), len(component), (name, name) in edges)
        for name, component in components.items()
        if len(component) > 1 or (name, name) in edges
    )


def test_connected_components_ignore_edge_direction(tangle):
    processes_df, edges = tangle
    components = compute_hop_distances(edges | {(dst, src) for src, dst in edges})
    expected = [
        (name, min(component), len(component)) for name, component in components.items()
    ]
    assert sorted(
        collect_sorted_tuples(impact.find_components(processes_df))
    ) == sorted(expected)


@pytest.fixture
def long_chain(spark, small):
    """Return an estate with a 600-node lineage chain whose last 400 nodes form a cycle."""
    names = [f"n{i:03}" for i in range(600)]
    for src, dst in zip(names, [*names[1:], names[200]], strict=True):
        small.process([src], [dst])
    small.asset(names[0], connection_name=SOURCE)
    small.asset(names[100], "S3Object")
    small.asset(names[-1], "Dashboard")
    return Estate(spark, small.write())


def test_long_chain_has_one_component_and_one_cycle(long_chain):
    assert set(
        collect_sorted_tuples(
            impact.find_components(long_chain.processes),
            "component_qn",
            "component_size",
        )
    ) == {("n000", 600)}
    assert (
        collect_sorted_tuples(
            impact.find_cycles(long_chain.processes), "cycle_qn", "cycle_size"
        )
        == [("n200", 400)] * 400
    )


def test_shortcut_edges_preserve_distances_and_depth_limits(long_chain):
    sources_df = impact.find_dashboard_sources(
        long_chain.assets, long_chain.processes, SOURCE
    )
    assert collect_sorted_tuples(sources_df, "hops", "via_object") == [(599, True)]
    neighborhoods_df = impact.find_neighborhoods(
        long_chain.assets, long_chain.processes, depth=30
    )
    expected = [
        (f"n{100 + offset:03}", abs(offset)) for offset in range(-30, 31) if offset
    ]
    assert collect_sorted_tuples(neighborhoods_df, "related_qn", "hops") == expected


def test_wide_process_edge_count_is_inputs_plus_outputs(spark, small):
    small.process([f"in{i}" for i in range(200)], [f"out{i}" for i in range(300)])
    assert (
        graph.build_edges(
            graph.links(Estate(spark, small.write()).processes, "Process")
        ).count()
        == 500
    )


def test_wide_process_neighbors_match_pairwise_expansion(spark, small):
    rng = random.Random(5)
    keys = [f"{i:02}.csv" for i in range(25)]
    for key in keys:
        small.file(key, rng.choice(["email", "ssn", "diagnosis", "amount"]))
    names = [*map(path_of, keys), *(f"n{i}" for i in range(15))]
    for name in rng.sample(names, 30):
        small.asset(name)
    for size in [8] * 5 + [1] * 25:
        small.process(rng.sample(names, size), rng.sample(names, size + 2))
    estate = Estate(spark, small.write())
    origins_df = views.get_pii_objects(estate)
    pairwise, grouped = (
        PiiNeighbors(origins_df, estate.processes, estate.assets, limit)
        for limit in (99, 2)
    )
    assert collect_sorted_tuples(grouped.counts()) == collect_sorted_tuples(
        pairwise.counts()
    )
    for strategy in ("last", "most_sensitive"):
        assert collect_sorted_tuples(
            grouped.inherited(strategy)
        ) == collect_sorted_tuples(pairwise.inherited(strategy))


@pytest.mark.parametrize("width", [16, 17])
def test_failed_propagation_pairs_can_be_reconstructed_at_any_fan_out(
    spark, small, settings, width
):
    keys, missing_neighbors = (
        [f"{i:02}.{extension}" for i in range(width)] for extension in ("csv", "gone")
    )
    for key in keys:
        small.file(key, "email")
    paths = list(map(path_of, keys))
    small.process(paths, missing_neighbors)
    small.process(paths[:1], paths[:1])
    estate = Estate(spark, small.write(), settings)
    counts_df, _ = propagate(estate, views.get_pii_objects(estate))
    failures_df = estate.stored("propagation_failures")
    assert collect_sorted_tuples(failures_df, "neighbor_qn") == [
        (name,) for name in missing_neighbors
    ]
    pairs_df = failures_df.join(
        estate.stored("propagation_failure_origins"), ["process_id", "direction"]
    )
    assert collect_sorted_tuples(pairs_df, "qualified_name", "neighbor_qn") == [
        (path, name) for path in paths for name in missing_neighbors
    ]
    assert collect_sorted_tuples(counts_df, "failed") == [(width,)] * width


def test_propagation_avoids_row_explosion_on_wide_process(spark, small):
    keys = [f"{i:03}.csv" for i in range(1000)]
    for key in keys:
        small.file(key, "email")
        small.asset(key)
    small.process(list(map(path_of, keys)), keys)
    estate = Estate(spark, small.write())
    with rows_moved(spark) as row_counts:
        neighbors = PiiNeighbors(
            views.get_pii_objects(estate), estate.processes, estate.assets
        )
        assert (
            collect_sorted_tuples(neighbors.inherited(), "origin_qn", "origin_count")
            == [(path_of("999.csv"), 1000)] * 1000
        )
        assert (
            collect_sorted_tuples(neighbors.counts(), "propagated_to", "failed")
            == [(1000, 0)] * 1000
        )
    assert 0 < max(row_counts) < 20_000


def test_impact_analysis_avoids_row_explosion_at_hub(spark, small):
    tables, marts = ([f"{prefix}{i}" for i in range(1000)] for prefix in "tv")
    for table, mart in zip(tables, marts, strict=True):
        small.asset(table, connection_name=SOURCE)
        small.asset(mart, "View")
    small.asset("board", "Dashboard")
    for inputs, outputs in ((tables, ["hub"]), (["hub"], marts), (marts, ["board"])):
        small.process(inputs, outputs)
    estate = Estate(spark, small.write())
    with rows_moved(spark) as row_counts:
        counts_df = impact.count_dependants(estate.assets, estate.processes)
        assert (
            collect_sorted_tuples(counts_df.drop("asset_id")) == [(1001, 1, 3)] * 1000
        )
        assert (
            collect_sorted_tuples(
                impact.find_dashboard_sources(estate.assets, estate.processes, SOURCE),
                "hops",
            )
            == [(3,)] * 1000
        )
    assert 0 < max(row_counts) < 20_000
