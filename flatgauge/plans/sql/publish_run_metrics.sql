WITH intervals AS (
    SELECT
        model_name, split_name, avg(covered::INT) AS interval_coverage,
        median(interval_high - interval_low) AS interval_median_width
    FROM $conformal_intervals
    JOIN past_estimates USING (estimate_id, stage)
    WHERE stage = 'test' AND covered IS NOT NULL
    GROUP BY ALL
)
SELECT model_name, split_name, metric, metric_value
FROM (
    UNPIVOT (FROM $regression_metrics LEFT JOIN intervals USING (model_name, split_name))
    ON mae, rmse, r2, interval_coverage, interval_median_width INTO NAME metric VALUE metric_value
)
