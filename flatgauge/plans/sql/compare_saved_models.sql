WITH flats AS (SELECT listing_id AS id, * FROM $prepare_modelling_table),
errors AS (
    SELECT model_name, base_rent - predicted_rent AS miss
    FROM (
        SELECT id, model_name, predicted_rent FROM $_forest_predictions
        UNION ALL
        SELECT id, model_name, any_value(intercept) + sum(term) FROM $_linear_terms GROUP BY ALL
    )
    JOIN flats USING (id)
)
SELECT
    model_name,
    count(*) AS n,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse,
    avg(miss) AS mean_error,
    median(abs(miss)) AS median_ae,
    100 * avg((abs(miss) <= 100)::INT) AS pct_within_100,
    row_number() OVER (ORDER BY avg(abs(miss)), model_name) = 1 AS best
FROM errors
GROUP BY model_name
