WITH flats AS (SELECT listing_id AS id, * FROM $prepare_modelling_table),
terms AS (
    SELECT id, feature, intercept, coalesce(term, 0) AS term
    FROM (
        SELECT id, unnest([
            'living_space', 'rooms', 'floor_no', 'building_age', 'log_size', 'rooms_per_m2', 'amenity_score',
            'geo_plz', 'geo_bln', 'heating_type', 'flat_condition', 'age_bin', 'size_bin'
        ]) AS feature
        FROM flats
    )
    LEFT JOIN (FROM $_linear_terms WHERE model_name = 'linear_model') USING (id, feature)
)
SELECT
    id AS listing_id,
    feature,
    term - avg(term) OVER (PARTITION BY feature) AS attribution,
    max(intercept) OVER (PARTITION BY id) + sum(term) OVER (PARTITION BY id) AS predicted_rent
FROM terms
