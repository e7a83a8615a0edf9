SELECT
    estimate_id,
    stage,
    (1 + predicted_rent) * exp(-conformal_q) - 1 AS interval_low,
    (1 + predicted_rent) * exp(conformal_q) - 1 AS interval_high,
    CASE WHEN isfinite(actual_rent) THEN actual_rent BETWEEN interval_low - 1e-6 AND interval_high + 1e-6 END AS covered
FROM past_estimates
JOIN $conformal_calibration USING (model_name, split_name)
WHERE stage IN ('test', 'live') AND isfinite(predicted_rent) AND predicted_rent > -1
