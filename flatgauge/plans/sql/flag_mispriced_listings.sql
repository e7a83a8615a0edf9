WITH flats AS (SELECT listing_id AS id, * FROM $prepare_modelling_table)
SELECT
    listing_id, geo_bln, asked_rent, predicted_rent, interval_low, interval_high,
    100 * (asked_rent - predicted_rent) / predicted_rent AS gap_pct,
    if(asked_rent > interval_high, 'overpriced', 'underpriced') AS verdict
FROM $_forest_predictions
JOIN flats USING (id)
JOIN (SELECT DISTINCT listing_id, base_rent AS asked_rent FROM listings) USING (listing_id)
WHERE model_name = 'final_model' AND asked_rent NOT BETWEEN interval_low AND interval_high
