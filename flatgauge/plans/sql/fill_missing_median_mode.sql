WITH modes AS (
    SELECT column_name, first(x ORDER BY n DESC, x) AS most_frequent
    FROM (
        SELECT column_name, x, count(*) AS n
        FROM (
            UNPIVOT listings ON regio1, regio3, geo_plz, flat_condition, interior_qual, heating_type, firing_types
            INTO NAME column_name VALUE x
        )
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    listing_id,
    coalesce(base_rent, median(base_rent) OVER ()) AS base_rent,
    coalesce(service_charge, median(service_charge) OVER ()) AS service_charge,
    coalesce(heating_costs, median(heating_costs) OVER ()) AS heating_costs,
    coalesce(total_rent, median(total_rent) OVER ()) AS total_rent,
    coalesce(living_space, median(living_space) OVER ()) AS living_space,
    coalesce(no_rooms, median(no_rooms) OVER ()) AS no_rooms,
    coalesce(floor_no, median(floor_no) OVER ()) AS floor_no,
    coalesce(year_constructed, median(year_constructed) OVER ()) AS year_constructed,
    coalesce(regio1, (SELECT most_frequent FROM modes WHERE column_name = 'regio1')) AS regio1,
    coalesce(regio3, (SELECT most_frequent FROM modes WHERE column_name = 'regio3')) AS regio3,
    coalesce(geo_plz, (SELECT most_frequent FROM modes WHERE column_name = 'geo_plz')) AS geo_plz,
    coalesce(flat_condition, (SELECT most_frequent FROM modes WHERE column_name = 'flat_condition')) AS flat_condition,
    coalesce(interior_qual, (SELECT most_frequent FROM modes WHERE column_name = 'interior_qual')) AS interior_qual,
    coalesce(heating_type, (SELECT most_frequent FROM modes WHERE column_name = 'heating_type')) AS heating_type,
    coalesce(firing_types, (SELECT most_frequent FROM modes WHERE column_name = 'firing_types')) AS firing_types
FROM $_finite_listings
