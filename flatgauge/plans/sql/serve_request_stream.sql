SELECT
    request_id,
    received_at::DATE AS received_on,
    if(predicted_rent IS NULL, 'rejected', 'scored') AS status,
    predicted_rent, interval_low, interval_high
FROM (SELECT DISTINCT request_id, received_at FROM rent_requests)
LEFT JOIN $score_requests USING (request_id)
