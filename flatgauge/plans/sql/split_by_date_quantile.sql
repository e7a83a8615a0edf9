WITH days AS (SELECT listing_id, listed_on, listed_on - DATE '1970-01-01' AS day_no FROM listings)
SELECT
    listing_id, listed_on,
    if(day_no >= (SELECT round(quantile_cont(day_no, 0.8), 3) FROM days), 'test', 'train') AS side
FROM days
