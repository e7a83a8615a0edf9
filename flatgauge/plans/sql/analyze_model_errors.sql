WITH flats AS (SELECT listing_id AS id, * FROM $prepare_modelling_table),
scored AS (
    SELECT geo_bln, living_space, base_rent AS actual_rent, base_rent - predicted_rent AS miss
    FROM $_forest_predictions
    JOIN flats USING (id)
    WHERE model_name = 'final_model'
),
largest AS (
    SELECT geo_bln FROM flats WHERE geo_bln IS NOT NULL GROUP BY geo_bln ORDER BY count(*) DESC, geo_bln LIMIT 10
),
segments AS (
    SELECT
        actual_rent,
        miss,
        unnest(['all', 'price', 'size', 'district']) AS dimension,
        unnest(['all', price_band, size_band, if(geo_bln IN (FROM largest), geo_bln, NULL)]) AS segment
    FROM $_report_bands
)
SELECT
    dimension, segment, count(*) AS n, avg(actual_rent) AS mean_rent, avg(abs(miss)) AS mae,
    median(abs(miss)) AS median_ae, avg(miss) AS mean_error, stddev_samp(miss) AS std_error
FROM segments
WHERE segment IS NOT NULL
GROUP BY ALL
