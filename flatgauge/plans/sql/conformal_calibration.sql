SELECT
    model_name, split_name, 0.1::DOUBLE AS alpha, n, quantile_level,
    scores[below + 1] + (spot - below) * (scores[least(below + 2, n)] - scores[below + 1]) AS conformal_q
FROM (
    SELECT
        model_name,
        split_name,
        list_sort(list(abs(ln(1 + actual_rent) - ln(1 + predicted_rent)))) AS scores,
        count(*) AS n,
        least(1, ceil(9 * (n + 1) / 10) / n) AS quantile_level,
        quantile_level * (n - 1) AS spot,
        floor(spot)::BIGINT AS below
    FROM $_estimate_errors
    WHERE stage = 'calibration' AND actual_rent > -1 AND predicted_rent > -1
    GROUP BY model_name, split_name
)
