-- Every node of the saved forests.
WITH RECURSIVE nested (model_name, tree_no, node_path, node) AS (
    SELECT model_name, generate_subscripts(trees, 1) - 1, '', unnest(trees)
    FROM (SELECT model_name, (model_json -> 'trees')::JSON[] AS trees FROM saved_models)
    UNION ALL
    SELECT model_name, tree_no, node_path || unnest(['L', 'R']), unnest([node -> 'left_child', node -> 'right_child'])
    FROM nested
    WHERE json_exists(node, 'split_feature')
)
SELECT
    model_name,
    tree_no::INT AS tree_no,
    node_path,
    (node ->> 'split_feature')::BIGINT AS input_index,
    (node ->> 'threshold')::DOUBLE AS threshold,
    (node ->> 'default_left')::BOOLEAN AS default_left,
    (node ->> 'leaf_value')::DOUBLE AS leaf_value,
    coalesce(node ->> 'internal_count', node ->> 'leaf_count')::BIGINT AS n_rows
FROM nested
