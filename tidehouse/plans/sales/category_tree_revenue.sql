WITH RECURSIVE {{changes}},
chains AS (
    SELECT id AS node, id AS member, parent_id, [id] AS visited FROM dim_category
    UNION ALL
    SELECT node, parent.id, parent.parent_id, visited || [parent.id]
    FROM chains JOIN dim_category AS parent ON parent.id = chains.parent_id
    WHERE NOT list_contains(visited, parent.id)
),
sold AS (
    SELECT category_id AS node, record_id, line_amount FROM line_records JOIN dim_sku ON id = sku_id
)
SELECT below.member AS category_id, top.member AS root_id, (len(top.visited) - 1)::INT AS depth,
       count(record_id) FILTER (below.node = below.member) AS own_lines,
       count(record_id) AS tree_lines, coalesce(sum(line_amount), 0) AS tree_revenue
FROM chains AS below
LEFT JOIN sold USING (node)
LEFT JOIN chains AS top ON top.node = below.member AND top.parent_id IS NULL
GROUP BY ALL
