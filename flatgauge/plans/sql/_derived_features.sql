-- The enclosing statement's raw_flats with the derived features.
SELECT
    * REPLACE (space AS living_space, room_count AS rooms),
    CASE WHEN year_constructed IS NOT NULL THEN least(greatest(2026 - year_constructed::BIGINT, 0), 200)::INT END
        AS building_age,
    CASE
        WHEN building_age > 100 THEN 'very_old'
        WHEN building_age > 50 THEN 'old'
        WHEN building_age > 20 THEN 'medium'
        WHEN building_age > 5 THEN 'new'
        WHEN building_age > 0 THEN 'very_new'
    END AS age_bin,
    CASE
        WHEN space > 500 THEN NULL
        WHEN space > 100 THEN 'very_large'
        WHEN space > 70 THEN 'large'
        WHEN space > 40 THEN 'medium'
        WHEN space > 0 THEN 'small'
    END AS size_bin,
    CASE WHEN space > -1 THEN ln(1 + space) END AS log_size,
    CASE
        WHEN space = 0 THEN CASE WHEN room_count > 0 THEN 0.1 END
        WHEN room_count / space > 0.1 THEN 0.1
        ELSE room_count / space
    END AS rooms_per_m2,
    len(list_filter([has_kitchen, has_balcony, has_garden, cellar], lambda flag: flag))::INT AS amenity_score
FROM (
    SELECT *, if(isfinite(living_space), living_space, NULL) AS space, if(isfinite(rooms), rooms, NULL) AS room_count
    FROM raw_flats
)
