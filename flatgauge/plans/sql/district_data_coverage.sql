SELECT
    geo_bln,
    count(*) AS n_listings,
    count(*) / sum(count(*)) OVER () AS listing_share,
    count(DISTINCT geo_plz) AS n_postal_codes,
    min(listed_on) AS first_listed,
    max(listed_on) AS last_listed,
    count(*) FILTER (isfinite(total_rent) AND isfinite(base_rent) AND total_rent < base_rent) AS n_warm_below_cold
FROM (SELECT DISTINCT * FROM $_named_listings WHERE regio1 = 'Velmark' AND regio3 IS NOT NULL)
GROUP BY geo_bln
