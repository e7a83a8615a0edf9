SELECT listing_id, geo_bln, if(geo_bln IN ('Tilmer Höhe', 'Alt Ostrahn', 'Grünvesk'), 'test', 'train') AS side
FROM $prepare_modelling_table
