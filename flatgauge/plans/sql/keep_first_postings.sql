SELECT DISTINCT * FROM $_postings WHERE listing_id IN (SELECT first_listing_id FROM $dedupe_reposts_first_last)
