SELECT
    model_name,
    split_name,
    (row_number() OVER (PARTITION BY model_name, split_name ORDER BY abs(miss) DESC, estimate_id))::INT AS place,
    estimate_id, actual_rent, predicted_rent, abs(miss) AS abs_error,
    nullif(living_space, 'NaN') AS living_space,
    nullif(rooms, 'NaN') AS rooms
FROM $_estimate_errors
WHERE stage = 'test'
QUALIFY place <= 10
