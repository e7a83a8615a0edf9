SELECT
    model_name, split_name, geo_bln, count(*) AS n, avg(covered::INT) AS coverage,
    median(interval_high - interval_low) AS median_width
FROM $conformal_intervals
JOIN past_estimates USING (estimate_id, stage)
WHERE stage = 'test' AND geo_bln IS NOT NULL AND covered IS NOT NULL
GROUP BY ALL
