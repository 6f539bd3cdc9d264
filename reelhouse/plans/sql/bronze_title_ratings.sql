SELECT * FROM prep_title_ratings
