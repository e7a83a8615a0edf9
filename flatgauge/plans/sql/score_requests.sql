WITH raw_flats AS (SELECT request_id AS id, * FROM $_accepted_requests),
flats AS $_derived_features
SELECT
    request_id,
    round(exact.predicted_rent, 2) AS predicted_rent,
    round(exact.interval_low, 2) AS interval_low,
    round(exact.interval_high, 2) AS interval_high,
    round(exact.predicted_rent, 2) / living_space AS rent_per_m2
FROM $_forest_predictions AS exact
JOIN flats USING (id)
WHERE model_name = 'final_model'
