SELECT
    first(listing_id ORDER BY listed_on NULLS FIRST, listing_id) AS first_listing_id,
    last(listing_id ORDER BY listed_on NULLS FIRST, listing_id) AS last_listing_id,
    first(base_rent ORDER BY listed_on NULLS FIRST, listing_id) AS first_rent,
    last(base_rent ORDER BY listed_on NULLS FIRST, listing_id) AS last_rent,
    count(DISTINCT listing_id) AS n_postings,
    count(*) AS n_rows
FROM $_postings
GROUP BY geo_plz, street, living_space, no_rooms, floor_no
