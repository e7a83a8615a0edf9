WITH sides AS (
    SELECT
        *,
        unnest(['temporal', 'spatial', 'grouped']) AS split_name,
        unnest([listed_on >= '2026-01-01', geo_bln IN ('Tilmer Höhe', 'Alt Ostrahn', 'Grünvesk'), fold = 0]) IS NOT TRUE
            AS trains
    FROM $prepare_modelling_table
    JOIN (SELECT listing_id, fold FROM $assign_group_folds) USING (listing_id)
),
matched AS (
    SELECT
        split_name,
        trains,
        bool_or(trains) OVER (PARTITION BY split_name, geo_plz) AS has_code,
        bool_or(trains) OVER (PARTITION BY split_name, geo_bln) AS has_district,
        bool_or(trains) OVER (
            PARTITION BY split_name, living_space, rooms, floor_no, building_age, log_size, rooms_per_m2, amenity_score,
                geo_plz, geo_bln, heating_type, flat_condition, age_bin, size_bin
        ) AS has_twin
    FROM sides
)
SELECT
    split_name,
    count(*) FILTER (trains) AS n_train,
    count(*) FILTER (NOT trains) AS n_test,
    count(*) FILTER (NOT trains AND has_code) AS n_known_code,
    count(*) FILTER (NOT trains AND has_district) AS n_known_district,
    count(*) FILTER (NOT trains AND has_twin) AS n_twins
FROM unnest(['temporal', 'spatial', 'grouped']) AS splits (split_name)
LEFT JOIN matched USING (split_name)
GROUP BY split_name
