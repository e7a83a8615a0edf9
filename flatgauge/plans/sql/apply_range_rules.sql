SELECT
    listing_id,
    base_rent,
    CASE WHEN NOT isnan(living_space) THEN least(greatest(living_space, 10), 500) END AS living_space,
    CASE WHEN NOT isnan(no_rooms) THEN least(greatest(no_rooms, 0.5), 20) END AS no_rooms,
    CASE WHEN floor_no BETWEEN 0 AND 50 THEN floor_no END AS floor_no,
    CASE WHEN year_constructed BETWEEN 1800 AND 2030 THEN year_constructed END AS year_constructed
FROM listings
WHERE base_rent BETWEEN 100 AND 10000
