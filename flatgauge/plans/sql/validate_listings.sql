WITH counted (issue, column_name, n) AS (
    SELECT 'mostly_missing', column_name, count(*) FILTER (is_missing)
    FROM $_missing_cells
    GROUP BY column_name
    HAVING avg(is_missing::INT) > 0.5
    UNION ALL
    SELECT 'duplicate_rows', '*', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listings)) FROM listings
    UNION ALL
    SELECT 'negative_target', 'base_rent', count(*) FROM listings WHERE base_rent < 0
    UNION ALL
    SELECT 'zero_target', 'base_rent', count(*) FROM listings WHERE base_rent = 0
)
SELECT *, 100 * n / (SELECT count(*) FROM listings) AS pct FROM counted WHERE n > 0
UNION ALL
SELECT 'missing_column', required, NULL, NULL
FROM unnest(['base_rent', 'living_space', 'rooms', 'geo_plz', 'geo_bln']) AS documented (required)
WHERE required NOT IN (SELECT column_name FROM (DESCRIBE listings))
