WITH models AS (
    SELECT
        model_name,
        avg(abs(miss)) FILTER (split_name = 'random') AS mae_random,
        avg(abs(miss)) FILTER (split_name = 'grouped') AS mae_grouped
    FROM $_estimate_errors
    WHERE stage = 'test'
    GROUP BY model_name
)
SELECT
    *,
    mae_grouped - mae_random AS leakage_gap,
    1 - mae_random / (SELECT nullif(mae_random, 0) FROM models WHERE model_name = 'median') AS lift_random,
    1 - mae_grouped / (SELECT nullif(mae_grouped, 0) FROM models WHERE model_name = 'median') AS lift_grouped
FROM models
