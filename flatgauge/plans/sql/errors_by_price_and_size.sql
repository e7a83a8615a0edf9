WITH scored AS $_estimate_errors
SELECT
    model_name, split_name, price_band, size_band, count(*) AS n, avg(actual_rent) AS mean_rent, avg(abs(miss)) AS mae,
    median(abs(miss)) AS median_ae, avg(miss) AS mean_error, stddev_samp(miss) AS std_error
FROM $_report_bands
WHERE price_band IS NOT NULL AND size_band IS NOT NULL
GROUP BY ALL
