-- Listings with null for NaN.
SELECT * REPLACE (
    nullif(base_rent, 'NaN') AS base_rent,
    nullif(service_charge, 'NaN') AS service_charge,
    nullif(heating_costs, 'NaN') AS heating_costs,
    nullif(total_rent, 'NaN') AS total_rent,
    nullif(living_space, 'NaN') AS living_space,
    nullif(no_rooms, 'NaN') AS no_rooms
)
FROM listings
