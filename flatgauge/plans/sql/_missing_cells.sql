-- Per row and column of the listings, whether the value is null or NaN.
UNPIVOT (
    SELECT
        regio1 AS region,
        COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::TEXT LIKE '%nan') AS "\0"
    FROM listings
)
ON COLUMNS(* EXCLUDE (region)) INTO NAME column_name VALUE is_missing
