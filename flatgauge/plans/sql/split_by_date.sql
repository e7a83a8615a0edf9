SELECT listing_id, listed_on, if(listed_on >= '2026-01-01', 'test', 'train') AS side FROM listings
