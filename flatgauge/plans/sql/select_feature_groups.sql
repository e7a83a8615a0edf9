WITH raw_flats AS (FROM $_named_listings WHERE regio1 = 'Velmark')
SELECT
    listing_id, living_space, rooms, floor_no, building_age, log_size, rooms_per_m2, amenity_score,
    geo_plz, geo_bln, heating_type, flat_condition, age_bin, size_bin, has_kitchen, has_balcony, has_garden, cellar
FROM $_derived_features
