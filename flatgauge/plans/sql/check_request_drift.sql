WITH training_values AS (SELECT '' AS place, feature, x FROM $_numeric_features),
live_values AS (SELECT '' AS period, '' AS place, feature, x FROM $_logged_numbers)
SELECT feature, n_reference, n_live, psi, verdict FROM $_stability
