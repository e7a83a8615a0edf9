WITH scored AS (FROM $_estimate_errors WHERE stage = 'test')
SELECT * FROM $_test_metrics
