WITH flats AS MATERIALIZED $prepare_modelling_table,
constants AS (
    SELECT
        geo_bln,
        (SELECT count(*) FROM flats WHERE geo_bln IS DISTINCT FROM district.geo_bln) AS n_train,
        (SELECT avg(base_rent) FROM flats WHERE geo_bln IS DISTINCT FROM district.geo_bln) AS train_mean,
        (SELECT median(base_rent) FROM flats WHERE geo_bln IS DISTINCT FROM district.geo_bln) AS train_median
    FROM (SELECT DISTINCT geo_bln FROM flats) AS district
)
SELECT
    geo_bln, n_train, count(*) AS n_test, train_mean, train_median,
    avg(abs(base_rent - train_mean)) AS mae_mean, avg(abs(base_rent - train_median)) AS mae_median
FROM flats
JOIN constants USING (geo_bln)
WHERE n_train > 0
GROUP BY ALL
