WITH training_values AS (
    SELECT
        0 AS fold,
        unnest(['service_charge', 'heating_costs', 'living_space', 'no_rooms', 'floor_no', 'year_constructed'])
            AS feature,
        unnest([service_charge, heating_costs, living_space, no_rooms, floor_no, year_constructed]) AS x
    FROM $_finite_listings
    WHERE listed_on IS NULL OR listed_on < '2026-01-01'
)
SELECT feature, n_missing, fill_value, center, spread FROM $_fitted_scaling
