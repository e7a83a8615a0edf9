WITH raw_flats AS (SELECT DISTINCT * FROM $_plausible_listings)
SELECT
    listing_id, listed_on, living_space, rooms, floor_no, building_age, log_size, rooms_per_m2, amenity_score,
    geo_plz, geo_bln, heating_type, flat_condition, age_bin, size_bin,
    (SELECT least(greatest(flat.base_rent, lower_bound), upper_bound) FROM $_rent_fence) AS base_rent
FROM $_derived_features AS flat
