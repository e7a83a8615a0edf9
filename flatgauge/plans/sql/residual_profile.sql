SELECT
    model_name, split_name, stage, count(*) AS n,
    avg(miss) AS mean_residual, stddev_pop(miss) AS std_residual, min(miss) AS min_residual, max(miss) AS max_residual,
    quantile_cont(miss, 0.25) AS q25, quantile_cont(miss, 0.5) AS q50, quantile_cont(miss, 0.75) AS q75,
    CASE WHEN count(*) < 3 THEN NULL WHEN min(miss) = max(miss) THEN 0 ELSE skewness(miss) END AS skewness,
    CASE WHEN count(*) < 4 THEN NULL WHEN min(miss) = max(miss) THEN 0 ELSE kurtosis(miss) END AS kurtosis
FROM $_estimate_errors
GROUP BY model_name, split_name, stage
