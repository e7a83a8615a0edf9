SELECT model_name, tree_no, node_path, input_name, threshold, default_left, leaf_value, n_rows
FROM $_forest_nodes
LEFT JOIN (
    SELECT input_index, input_name FROM saved_scaling
    UNION ALL
    SELECT input_index, input_name FROM saved_categories
) USING (input_index)
