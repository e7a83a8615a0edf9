SELECT
    scored_at::DATE AS scored_on, model_name, coalesce(geo_bln, 'unknown') AS district, count(*) AS n,
    avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, 100 * avg((abs(miss) <= 100)::INT) AS pct_within_100
FROM $_estimate_errors
WHERE stage = 'live'
GROUP BY ALL
