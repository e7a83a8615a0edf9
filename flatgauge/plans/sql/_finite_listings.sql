-- The numeric and category columns of the listings, with null for numbers that are not finite.
SELECT
    listing_id,
    listed_on,
    if(isfinite(base_rent), base_rent, NULL) AS base_rent,
    if(isfinite(service_charge), service_charge, NULL) AS service_charge,
    if(isfinite(heating_costs), heating_costs, NULL) AS heating_costs,
    if(isfinite(total_rent), total_rent, NULL) AS total_rent,
    if(isfinite(living_space), living_space, NULL) AS living_space,
    if(isfinite(no_rooms), no_rooms, NULL) AS no_rooms,
    floor_no, year_constructed, regio1, regio3, geo_plz, flat_condition, interior_qual, heating_type, firing_types
FROM listings
