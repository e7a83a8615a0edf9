WITH fence AS $_rent_fence,
city AS (FROM listings WHERE regio1 = 'Velmark'),
with_rent AS (FROM city WHERE NOT isnan(base_rent)),
good_rent AS (FROM with_rent WHERE base_rent BETWEEN 100 AND 10000),
good_space AS (FROM good_rent WHERE living_space BETWEEN 10 AND 500),
good_rooms AS (FROM good_space WHERE no_rooms BETWEEN 0.5 AND 20),
capped AS (
    FROM good_rooms
    WHERE base_rent NOT BETWEEN (SELECT lower_bound - 1e-6 FROM fence) AND (SELECT upper_bound + 1e-6 FROM fence)
),
steps (step_no, rule_name, rows_after, lower_bound, upper_bound) AS (
    SELECT 1, 'missing_target', count(*), NULL::DOUBLE, NULL::DOUBLE FROM with_rent
    UNION ALL SELECT 2, 'target_range', count(*), 100, 10000 FROM good_rent
    UNION ALL SELECT 3, 'living_space_range', count(*), 10, 500 FROM good_space
    UNION ALL SELECT 4, 'rooms_range', count(*), 0.5, 20 FROM good_rooms
    UNION ALL SELECT 5, 'target_cap', (SELECT count(*) FROM good_rooms), lower_bound, upper_bound FROM fence
    UNION ALL SELECT 6, 'duplicates', count(*), NULL, NULL FROM (SELECT DISTINCT * FROM good_rooms)
)
SELECT
    step_no, rule_name, rows_before,
    if(step_no = 5, (SELECT count(*) FROM capped), rows_before - rows_after) AS rows_affected,
    rows_after, lower_bound, upper_bound
FROM (
    SELECT *, coalesce(lag(rows_after) OVER (ORDER BY step_no), (SELECT count(*) FROM city)) AS rows_before FROM steps
)
