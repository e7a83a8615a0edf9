SELECT
    months.*,
    mae AS test_mae,
    live_mae / nullif(mae, 0) - 1 AS degradation,
    (live_mae > 1.1 * mae) IS TRUE AS alert
FROM (
    SELECT
        model_name, split_name, date_trunc('month', scored_at)::DATE AS month_start,
        count(*) AS n, avg(abs(miss)) AS live_mae
    FROM $_estimate_errors
    WHERE stage = 'live'
    GROUP BY ALL
) AS months
LEFT JOIN $regression_metrics USING (model_name, split_name)
