-- What every saved forest predicts for the enclosing statement's flats, with and without filling missing numbers.
WITH RECURSIVE
nodes AS MATERIALIZED $_forest_nodes,
inputs AS MATERIALIZED $_saved_inputs,
walk (id, is_filled, model_name, tree_no, node_path) AS (
    SELECT id, unnest([true, false]), model_name, tree_no, ''
    FROM (
        SELECT id, unnest((SELECT list({model_name: model_name, tree_no: tree_no}) FROM nodes WHERE node_path = ''),
            recursive := true)
        FROM flats
    )
    UNION ALL
    SELECT
        id, is_filled, model_name, tree_no,
        node_path || if(
            coalesce(if(filled IS NULL, 0, if(is_filled, filled, unfilled)) <= threshold, default_left), 'L', 'R'
        )
    FROM walk
    JOIN nodes USING (model_name, tree_no, node_path)
    LEFT JOIN inputs USING (id, input_index)
    WHERE leaf_value IS NULL
),
sums AS (
    SELECT
        id, model_name,
        sum(leaf_value) FILTER (is_filled) AS filled, sum(leaf_value) FILTER (NOT is_filled) AS unfilled
    FROM walk
    JOIN nodes USING (model_name, tree_no, node_path)
    GROUP BY ALL
)
SELECT
    id,
    model_name,
    if(is_log, exp(filled) - 1, filled) AS predicted_rent,
    if(is_log, exp(unfilled) - 1, unfilled) AS rent_unfilled,
    (1 + predicted_rent) * exp(-conformal_q) - 1 AS interval_low,
    (1 + predicted_rent) * exp(conformal_q) - 1 AS interval_high
FROM sums
JOIN (SELECT model_name, conformal_q, (model_json ->> 'expm1')::BOOLEAN AS is_log FROM saved_models) USING (model_name)
