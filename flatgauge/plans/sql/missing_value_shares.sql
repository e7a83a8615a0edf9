SELECT
    region AS regio1,
    column_name,
    count(*) AS n_rows,
    count(*) FILTER (is_missing) AS n_missing,
    n_missing / n_rows AS missing_share,
    missing_share > 0.5 AS flagged
FROM $_missing_cells
WHERE region IS NOT NULL AND column_name <> 'regio1'
GROUP BY region, column_name
