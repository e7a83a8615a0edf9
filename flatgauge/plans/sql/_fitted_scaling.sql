-- Scaling of the enclosing statement's training_values (fold, feature, x).
SELECT
    fold, feature, count(*) AS n_train, count(*) - count(x) AS n_missing, any_value(middle) AS fill_value,
    avg(coalesce(x, middle)) AS center, if(min(x) = max(x), 1, stddev_pop(coalesce(x, middle))) AS spread
FROM training_values
JOIN (
    SELECT fold, feature, median(x) AS middle FROM training_values WHERE x IS NOT NULL GROUP BY ALL
) USING (fold, feature)
GROUP BY fold, feature
