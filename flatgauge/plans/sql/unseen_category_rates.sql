WITH categories AS (
    SELECT
        is_request,
        unnest(['geo_plz', 'geo_bln', 'heating_type', 'flat_condition']) AS feature,
        unnest([geo_plz, geo_bln, heating_type, flat_condition]) AS x
    FROM (
        SELECT true AS is_request, * FROM $_accepted_requests
        UNION ALL BY NAME
        SELECT false AS is_request, * FROM $prepare_modelling_table
    )
),
marked AS (
    SELECT
        *, coalesce(x, 'unknown') AS category, bool_and(is_request) OVER (PARTITION BY feature, category) AS is_unseen
    FROM categories
)
SELECT
    feature,
    count(*) FILTER (is_request) AS n_requests,
    count(*) FILTER (is_unseen) AS n_unseen,
    count(DISTINCT category) FILTER (is_unseen) AS n_unseen_values,
    n_unseen / nullif(n_requests, 0) AS unseen_share
FROM unnest(['geo_plz', 'geo_bln', 'heating_type', 'flat_condition']) AS features (feature)
LEFT JOIN marked USING (feature)
GROUP BY feature
