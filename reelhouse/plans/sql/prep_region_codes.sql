SELECT * FROM prep_region_codes
