SELECT
    regio1, target, count(rent) AS n, count(*) - count(rent) AS n_missing, min(rent) AS min_rent, max(rent) AS max_rent,
    avg(rent) AS mean_rent, median(rent) AS median_rent, stddev_samp(rent) AS std_rent,
    count(*) FILTER (rent < 0) AS n_negative, count(*) FILTER (rent = 0) AS n_zero
FROM (
    SELECT *, if(isfinite(x), x, NULL) AS rent
    FROM (
        SELECT regio1, unnest(['base_rent', 'total_rent']) AS target, unnest([base_rent, total_rent]) AS x FROM listings
    )
)
WHERE regio1 IS NOT NULL
GROUP BY ALL
