-- Decile bins of the enclosing statement's training_values (place, feature, x), with their counts and shares.
WITH deciles AS (
    SELECT DISTINCT
        place, feature,
        xs[spot // 10 + 1] + (xs[least(spot // 10 + 2, len(xs))] - xs[spot // 10 + 1]) * (spot % 10) / 10 AS edge
    FROM (
        SELECT *, unnest(range(11)) * (len(xs) - 1) AS spot
        FROM (SELECT place, feature, list_sort(list(x)) AS xs FROM training_values WHERE x IS NOT NULL GROUP BY ALL)
    )
),
bins AS (
    SELECT
        place, feature, unnest(range(len(edges) + 1))::INT AS bin_no,
        unnest(list_prepend(NULL, edges)) AS lower_edge, unnest(edges) AS upper_edge
    FROM (SELECT place, feature, list_sort(list(edge))[2:count(*) - 1] AS edges FROM deciles GROUP BY ALL)
)
SELECT
    place, feature, bin_no, lower_edge, upper_edge,
    count(*) FILTER (x >= coalesce(lower_edge, '-inf') AND x < coalesce(upper_edge, 'inf')) AS n,
    count(x) AS n_reference,
    n / n_reference AS reference_share
FROM bins
JOIN training_values USING (place, feature)
GROUP BY place, feature, bin_no, lower_edge, upper_edge
