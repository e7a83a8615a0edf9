WITH counted (basis, n_rows, n_distinct) AS (
    SELECT 'all_columns', count(*), count(DISTINCT listings) FROM listings
    UNION ALL
    SELECT 'flat', count(*), count(DISTINCT (geo_plz, street, living_space, no_rooms, floor_no)) FROM $_postings
    UNION ALL
    SELECT 'description', count(*), count(DISTINCT [description]) FROM listings
)
SELECT basis, n_rows, n_rows - n_distinct AS n_duplicates, 100 * n_duplicates / nullif(n_rows, 0) AS pct
FROM counted
