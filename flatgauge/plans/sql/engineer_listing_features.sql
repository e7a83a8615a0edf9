WITH raw_flats AS $_named_listings
SELECT listing_id, building_age, age_bin, size_bin, log_size, rooms_per_m2, amenity_score
FROM $_derived_features
