WITH training_values AS (SELECT '' AS place, feature, x FROM $_numeric_features),
live_values AS (SELECT log_day AS period, '' AS place, feature, x FROM $_logged_numbers WHERE log_day IS NOT NULL)
SELECT period AS log_day, feature, n_live, psi, verdict FROM $_stability
