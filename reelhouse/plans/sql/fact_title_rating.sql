SELECT * FROM fact_title_rating
