-- What each feature adds to each saved linear model's prediction for the enclosing statement's flats.
SELECT id, model_name, intercept, feature, filled * weight AS term
FROM $_saved_inputs
JOIN (
    SELECT model_name, intercept, generate_subscripts(weights, 1) - 1 AS input_index, unnest(weights) AS weight
    FROM (
        SELECT
            model_name,
            (model_json ->> 'intercept')::DOUBLE AS intercept,
            (model_json -> 'weights')::DOUBLE[] AS weights
        FROM saved_models
    )
) USING (input_index)
