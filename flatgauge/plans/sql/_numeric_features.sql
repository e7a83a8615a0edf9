-- The modelling table with one row per listing and numeric feature.
SELECT
    listing_id, listed_on, geo_bln,
    unnest(['living_space', 'rooms', 'floor_no', 'building_age', 'log_size', 'rooms_per_m2', 'amenity_score'])
        AS feature,
    unnest([living_space, rooms, floor_no, building_age, log_size, rooms_per_m2, amenity_score]) AS x
FROM $prepare_modelling_table
