-- Past estimates that have an error.
SELECT *, actual_rent - predicted_rent AS miss
FROM past_estimates
WHERE isfinite(actual_rent) AND isfinite(predicted_rent)
