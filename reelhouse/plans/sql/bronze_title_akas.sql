SELECT * FROM prep_title_akas
