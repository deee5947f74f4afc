-- uses: lineage_edges
WITH RECURSIVE ties AS (
    SELECT input, output FROM lineage_edges WHERE type_name = 'Process'
    UNION
    SELECT output, input FROM lineage_edges WHERE type_name = 'Process'
), least_names(name, least_name) USING KEY (name) AS (
    SELECT DISTINCT input, input FROM ties
    UNION ALL
    SELECT output, min(moved.least_name)
    FROM least_names AS moved
    JOIN ties ON input = moved.name
    JOIN recurring.least_names AS known ON known.name = output AND moved.least_name < known.least_name
    GROUP BY output
)
SELECT name AS qualified_name, least_name AS component_qn, count(*) OVER (PARTITION BY least_name) AS component_size
FROM least_names
