WITH training_values AS (
    SELECT '' AS place, feature, x FROM $_numeric_features WHERE feature IN ('living_space', 'rooms', 'floor_no')
)
SELECT feature, bin_no, lower_edge, upper_edge, n, reference_share FROM $_decile_bins
