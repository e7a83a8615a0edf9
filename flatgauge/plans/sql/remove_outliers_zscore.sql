SELECT *
FROM (
    SELECT
        listing_id,
        base_rent,
        avg(base_rent) OVER () - 3 * stddev_samp(base_rent) OVER () AS lower_bound,
        avg(base_rent) OVER () + 3 * stddev_samp(base_rent) OVER () AS upper_bound
    FROM $_finite_listings
)
QUALIFY base_rent BETWEEN lower_bound AND upper_bound
    OR count(*) FILTER (base_rent NOT BETWEEN lower_bound AND upper_bound) OVER () = 0
