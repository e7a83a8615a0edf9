SELECT * EXCLUDE (listed_on) FROM $_finite_listings WHERE COLUMNS(* EXCLUDE (listed_on)) IS NOT NULL
