SELECT request_id, len(bad_fields) = 0 AS accepted, bad_fields
FROM (
    SELECT DISTINCT
        request_id,
        list_filter([
            if(living_space BETWEEN 10 AND 500, NULL, 'living_space'),
            if(rooms BETWEEN 0.5 AND 20, NULL, 'rooms'),
            if(floor_no NOT BETWEEN 0 AND 50, 'floor_no', NULL),
            if(year_constructed NOT BETWEEN 1800 AND 2030, 'year_constructed', NULL)
        ], lambda field: field IS NOT NULL) AS bad_fields
    FROM rent_requests
)
