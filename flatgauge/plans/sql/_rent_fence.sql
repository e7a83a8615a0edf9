-- The quartile fence of the city's plausible rents.
SELECT q1 - 3 * (q3 - q1) AS lower_bound, q3 + 3 * (q3 - q1) AS upper_bound
FROM (SELECT quantile_cont(base_rent, 0.25) AS q1, quantile_cont(base_rent, 0.75) AS q3 FROM $_plausible_listings)
