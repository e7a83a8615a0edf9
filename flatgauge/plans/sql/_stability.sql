-- PSI of the enclosing statement's live_values (period, place, feature, x) against its training_values.
SELECT
    period, place, feature, n_reference, n_live, any_value(live_mean) AS mean_value, sum((a - e) * ln(a / e)) AS psi,
    CASE WHEN psi < 0.1 THEN 'STABLE' WHEN psi < 0.25 THEN 'MODERATE' ELSE 'SHIFTED' END AS verdict
FROM (
    SELECT
        period, place, feature, bin_no, n_reference, greatest(reference_share, 1e-4) AS e,
        count(*) AS n_live, avg(x) AS live_mean,
        greatest(avg((x >= coalesce(lower_edge, '-inf') AND x < coalesce(upper_edge, 'inf'))::INT), 1e-4) AS a
    FROM $_decile_bins
    JOIN live_values USING (place, feature)
    WHERE isfinite(x)
    GROUP BY ALL
)
GROUP BY period, place, feature, n_reference, n_live
