WITH rents AS (
    SELECT DISTINCT listing_id, regio1, if(listed_on >= '2026-01-01', 'test', 'train') AS side, base_rent
    FROM listings
    WHERE regio1 IS NOT NULL AND isfinite(base_rent)
),
fences AS (
    SELECT
        regio1, quantile_cont(base_rent, 0.25) AS q1, quantile_cont(base_rent, 0.75) AS q3,
        q1 - 3 * (q3 - q1) AS lower_bound, q3 + 3 * (q3 - q1) AS upper_bound
    FROM rents
    WHERE side = 'train'
    GROUP BY regio1
)
SELECT
    listing_id, regio1, side,
    least(greatest(base_rent, lower_bound), upper_bound) AS capped_rent, lower_bound, upper_bound
FROM rents
LEFT JOIN fences USING (regio1)
