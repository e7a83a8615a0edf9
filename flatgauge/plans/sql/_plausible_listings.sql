-- The city's rows that pass the range rules, repeats included.
SELECT *
FROM $_named_listings
WHERE regio1 = 'Velmark'
    AND base_rent BETWEEN 100 AND 10000
    AND living_space BETWEEN 10 AND 500
    AND rooms BETWEEN 0.5 AND 20
