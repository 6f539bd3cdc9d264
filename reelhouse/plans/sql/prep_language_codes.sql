SELECT * FROM prep_language_codes
