WITH training_values AS (SELECT geo_bln AS place, feature, x FROM $_numeric_features),
live_values AS (
    SELECT
        '' AS period, geo_bln AS place,
        unnest(['living_space', 'rooms', 'floor_no']) AS feature, unnest([living_space, rooms, floor_no]) AS x
    FROM $_accepted_requests
)
SELECT place AS geo_bln, feature, n_reference, n_live, psi, verdict FROM $_stability
