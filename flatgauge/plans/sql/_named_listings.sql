-- Listings under the model's column names, with the district cut from regio3.
SELECT
    * EXCLUDE (words, half),
    no_rooms AS rooms,
    balcony AS has_balcony,
    garden AS has_garden,
    CASE
        WHEN len(words) = 1 THEN ''
        WHEN words[:half] = words[half + 1:] THEN array_to_string(words[:half], ' ')
        ELSE array_to_string(words[:len(words) - 1], ' ')
    END AS geo_bln
FROM (SELECT *, string_split(regio3, '_') AS words, len(words) // 2 AS half FROM listings)
