SELECT
    listing_id,
    coalesce(base_rent, avg(base_rent) OVER ()) AS base_rent,
    coalesce(service_charge, avg(service_charge) OVER ()) AS service_charge,
    coalesce(heating_costs, avg(heating_costs) OVER ()) AS heating_costs,
    coalesce(total_rent, avg(total_rent) OVER ()) AS total_rent,
    coalesce(living_space, avg(living_space) OVER ()) AS living_space,
    coalesce(no_rooms, avg(no_rooms) OVER ()) AS no_rooms,
    coalesce(floor_no, avg(floor_no) OVER ()) AS floor_no,
    coalesce(year_constructed, avg(year_constructed) OVER ()) AS year_constructed,
    coalesce(regio1, 'unknown') AS regio1,
    coalesce(regio3, 'unknown') AS regio3,
    coalesce(geo_plz, 'unknown') AS geo_plz,
    coalesce(flat_condition, 'unknown') AS flat_condition,
    coalesce(interior_qual, 'unknown') AS interior_qual,
    coalesce(heating_type, 'unknown') AS heating_type,
    coalesce(firing_types, 'unknown') AS firing_types
FROM $_finite_listings
