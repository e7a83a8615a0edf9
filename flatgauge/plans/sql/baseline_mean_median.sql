WITH rents AS (SELECT base_rent, (listed_on >= '2026-01-01') IS TRUE AS is_test FROM $prepare_modelling_table),
constants AS (
    SELECT
        unnest(['mean', 'median']) AS model_name,
        unnest([avg(base_rent), median(base_rent)]) AS predicted_rent,
        count(*) AS n_train
    FROM rents
    WHERE NOT is_test
),
scored AS (
    SELECT model_name, 'temporal' AS split_name, base_rent AS actual_rent, base_rent - predicted_rent AS miss
    FROM (SELECT base_rent, unnest(['mean', 'median']) AS model_name FROM rents WHERE is_test)
    JOIN constants USING (model_name)
    WHERE n_train > 0
)
SELECT constants.*, n AS n_test, metrics.* EXCLUDE (model_name, split_name, n)
FROM constants
JOIN $_test_metrics AS metrics USING (model_name)
