-- The enclosing statement's scored rows with their price and size band.
SELECT
    *,
    CASE
        WHEN actual_rent > 10000 THEN NULL
        WHEN actual_rent > 1500 THEN '>€1500'
        WHEN actual_rent > 1000 THEN '€1000-1500'
        WHEN actual_rent > 500 THEN '€500-1000'
        WHEN actual_rent > 0 THEN '<€500'
    END AS price_band,
    CASE
        WHEN living_space > 500 THEN NULL
        WHEN living_space > 100 THEN '>100m²'
        WHEN living_space > 70 THEN '70-100m²'
        WHEN living_space > 40 THEN '40-70m²'
        WHEN living_space > 0 THEN '<40m²'
    END AS size_band
FROM scored
