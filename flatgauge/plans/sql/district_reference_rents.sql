WITH raw_flats AS MATERIALIZED (
    SELECT
        row_number() OVER (ORDER BY geo_bln, geo_plz) AS id,
        geo_bln,
        geo_plz,
        count(*) AS n_listings,
        median(base_rent / flat.living_space) AS median_rent_per_m2,
        60::DOUBLE AS living_space, 2::DOUBLE AS rooms, NULL::INT AS floor_no, NULL::INT AS year_constructed,
        NULL::TEXT AS heating_type, NULL::TEXT AS flat_condition,
        false AS has_kitchen, false AS has_balcony, false AS has_garden, false AS cellar
    FROM $prepare_modelling_table AS flat
    WHERE geo_bln IS NOT NULL AND geo_plz IS NOT NULL
    GROUP BY geo_bln, geo_plz
),
flats AS $_derived_features
SELECT
    geo_bln, geo_plz, n_listings, median_rent_per_m2,
    predicted_rent AS standard_rent,
    predicted_rent / 60 AS standard_rent_per_m2
FROM $_forest_predictions
JOIN flats USING (id)
WHERE model_name = 'final_model'
