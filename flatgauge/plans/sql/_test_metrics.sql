-- Metrics of the enclosing statement's scored rows, per model and split.
SELECT
    model_name,
    split_name,
    count(*) AS n,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse,
    CASE WHEN min(actual_rent) < max(actual_rent) THEN 1 - avg(miss * miss) / var_pop(actual_rent) END AS r2,
    median(abs(miss)) AS median_ae,
    100 * avg((abs(miss) <= 50)::INT) AS pct_within_50,
    100 * avg((abs(miss) <= 100)::INT) AS pct_within_100,
    100 * avg((abs(miss) <= 200)::INT) AS pct_within_200
FROM scored
GROUP BY model_name, split_name
