SELECT * FROM title_rating_silver
