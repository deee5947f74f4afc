-- Every pair of names that edges lead between, with the length of the shortest path.
-- uses: lineage_edges
WITH RECURSIVE paths(type_name, origin, target, hops) USING KEY (type_name, origin, target) AS (
    SELECT type_name, input, output, 1 FROM lineage_edges
    UNION ALL
    SELECT DISTINCT paths.type_name, paths.origin, edge.output, paths.hops + 1
    FROM paths
    JOIN lineage_edges AS edge ON edge.type_name = paths.type_name AND edge.input = paths.target
    ANTI JOIN recurring.paths AS known
        ON known.type_name = paths.type_name AND known.origin = paths.origin AND known.target = edge.output
)
SELECT * FROM paths
