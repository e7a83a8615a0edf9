SELECT
    column_name,
    lower_bound::DOUBLE AS lower_bound,
    upper_bound::DOUBLE AS upper_bound,
    count(x) AS n_checked,
    count(*) FILTER (x < lower_bound) AS n_below,
    count(*) FILTER (x > upper_bound) AS n_above
FROM (
    VALUES ('base_rent', 100, 10000), ('living_space', 10, 500), ('no_rooms', 0.5, 20), ('floor_no', 0, 50),
        ('year_constructed', 1800, 2030)
) AS ranges (column_name, lower_bound, upper_bound)
LEFT JOIN (
    UNPIVOT $_postings ON base_rent, living_space, no_rooms, floor_no, year_constructed INTO NAME column_name VALUE x
) USING (column_name)
GROUP BY column_name, ranges.lower_bound, ranges.upper_bound
