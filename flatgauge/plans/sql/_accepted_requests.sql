-- Each valid request once.
SELECT DISTINCT * FROM rent_requests WHERE request_id IN (SELECT request_id FROM $validate_requests WHERE accepted)
