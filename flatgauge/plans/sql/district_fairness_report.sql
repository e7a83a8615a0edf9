SELECT
    model_name, split_name, geo_bln, count(*) AS n, avg(abs(miss)) AS mae,
    avg(abs(miss)) / nullif(any_value(run_mae), 0) AS mae_ratio,
    100 * sum(-miss) / sum(actual_rent) AS bias_pct,
    avg((predicted_rent > actual_rent)::INT) AS over_share
FROM (
    SELECT *, avg(abs(miss)) OVER (PARTITION BY model_name, split_name) AS run_mae
    FROM $_estimate_errors
    WHERE stage = 'live' AND geo_bln IS NOT NULL AND actual_rent > 0
)
GROUP BY ALL
