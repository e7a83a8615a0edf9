WITH numbers AS (SELECT *, if(listed_on >= '2026-01-01', 'test', 'train') AS side FROM $_numeric_features),
training_values AS (SELECT 0 AS fold, feature, x FROM numbers WHERE side = 'train'),
scaled AS (
    SELECT
        listing_id, side, 'num__' || feature AS input_name,
        coalesce((coalesce(x, fill_value) - center) / spread, 0) AS z
    FROM numbers
    LEFT JOIN $_fitted_scaling USING (feature)
),
texts AS (
    SELECT *, 'cat__' || feature || '_' || coalesce(x, 'unknown') AS input_name
    FROM (
        SELECT
            listing_id, listed_on, unnest(range(6)) AS feature_no,
            unnest(['geo_plz', 'geo_bln', 'heating_type', 'flat_condition', 'age_bin', 'size_bin']) AS feature,
            unnest([geo_plz, geo_bln, heating_type, flat_condition, age_bin, size_bin]) AS x
        FROM $prepare_modelling_table
    )
),
vocabulary AS (
    SELECT input_name
    FROM texts
    WHERE listed_on IS NULL OR listed_on < '2026-01-01'
    QUALIFY input_name > min(input_name) OVER (PARTITION BY feature)
),
hot AS (
    SELECT
        listing_id,
        coalesce(list(input_name ORDER BY feature_no) FILTER (input_name IN (FROM vocabulary)), []) AS hot_inputs
    FROM texts
    GROUP BY listing_id
)
SELECT *
FROM (
    PIVOT scaled
    ON input_name IN (
        'num__living_space', 'num__rooms', 'num__floor_no', 'num__building_age', 'num__log_size', 'num__rooms_per_m2',
        'num__amenity_score'
    )
    USING first(z)
)
JOIN hot USING (listing_id)
