WITH flats AS (SELECT listing_id AS id, * FROM $prepare_modelling_table)
SELECT id AS listing_id, model_name, predicted_rent AS rent_filled, rent_unfilled
FROM $_forest_predictions
