-- The numbers of the log's complete lines, with the day on which each line was logged.
SELECT log_day, feature, CASE WHEN json_type(item) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN item::DOUBLE END AS x
FROM (
    SELECT
        CASE WHEN regexp_full_match(line ->> 'ts', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?')
            THEN try_cast(line ->> 'ts' AS TIMESTAMP)::DATE END AS log_day,
        unnest(['living_space', 'rooms', 'floor_no', 'prediction']) AS feature,
        unnest([line -> 'livingSpace', line -> 'rooms', line -> 'floor', line -> 'prediction']) AS item
    FROM (SELECT try_cast(json_line AS JSON) AS line FROM request_log)
)
