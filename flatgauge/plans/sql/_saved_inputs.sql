-- The non-zero saved inputs of the enclosing statement's flats, which have an id. `unfilled` is null where missing.
SELECT
    id, feature, input_index,
    (coalesce(x, fill_value) - center) / spread AS filled, (x - center) / spread AS unfilled
FROM (
    SELECT
        id,
        unnest(['living_space', 'rooms', 'floor_no', 'building_age', 'log_size', 'rooms_per_m2', 'amenity_score'])
            AS feature,
        unnest([living_space, rooms, floor_no, building_age, log_size, rooms_per_m2, amenity_score]::DOUBLE[]) AS x
    FROM flats
)
JOIN saved_scaling USING (feature)
UNION ALL
SELECT id, texts.feature, input_index, 1, 1
FROM (
    SELECT
        id,
        unnest(['geo_plz', 'geo_bln', 'heating_type', 'flat_condition', 'age_bin', 'size_bin']) AS feature,
        unnest([geo_plz, geo_bln, heating_type, flat_condition, age_bin, size_bin]) AS x
    FROM flats
) AS texts
JOIN saved_categories AS saved ON saved.feature = texts.feature AND category = coalesce(x, 'unknown')
