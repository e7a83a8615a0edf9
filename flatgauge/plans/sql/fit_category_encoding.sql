WITH categories AS (
    SELECT DISTINCT feature_no, feature, coalesce(x, 'unknown') AS category
    FROM (
        SELECT
            unnest(range(5)) AS feature_no,
            unnest(['geo_plz', 'regio3', 'heating_type', 'flat_condition', 'interior_qual']) AS feature,
            unnest([geo_plz, regio3, heating_type, flat_condition, interior_qual]) AS x
        FROM listings
        WHERE listed_on IS NULL OR listed_on < '2026-01-01'
    )
)
SELECT
    feature,
    category,
    if(has_input, 'cat__' || feature || '_' || category, NULL) AS input_name,
    if(has_input, row_number() OVER (PARTITION BY has_input ORDER BY feature_no, category) - 1, NULL)::INT
        AS input_index
FROM (SELECT *, category > min(category) OVER (PARTITION BY feature) AS has_input FROM categories)
