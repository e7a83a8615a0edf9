SELECT listing_id, listed_on, geo_plz, street, living_space, no_rooms, floor_no, base_rent
FROM $_postings
QUALIFY count(*) OVER (PARTITION BY geo_plz, street, living_space, no_rooms, floor_no) = 1
