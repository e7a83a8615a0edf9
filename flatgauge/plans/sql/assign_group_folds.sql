WITH RECURSIVE
flats AS MATERIALIZED $prepare_modelling_table,
queue AS MATERIALIZED (
    SELECT geo_plz, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, geo_plz DESC NULLS FIRST) AS turn
    FROM flats
    GROUP BY geo_plz
),
dealing (turn, loads) AS (
    SELECT 1::BIGINT, [0, 0, 0, 0, 0]::BIGINT[]
    UNION ALL
    SELECT
        turn + 1,
        list_transform(loads, lambda rows, fold: rows + if(fold = list_position(loads, list_min(loads)), n, 0))
    FROM dealing
    JOIN queue USING (turn)
)
SELECT listing_id, flats.geo_plz, (list_position(loads, list_min(loads)) - 1)::INT AS fold
FROM flats
JOIN queue ON flats.geo_plz IS NOT DISTINCT FROM queue.geo_plz
JOIN dealing USING (turn)
