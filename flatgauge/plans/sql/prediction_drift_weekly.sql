WITH training_values AS (SELECT '' AS place, 'prediction' AS feature, base_rent AS x FROM $prepare_modelling_table),
live_values AS (
    SELECT date_trunc('week', log_day)::DATE AS period, '' AS place, feature, x
    FROM $_logged_numbers
    WHERE log_day IS NOT NULL
)
SELECT period AS week_start, n_live, mean_value AS mean_prediction, psi, verdict FROM $_stability
