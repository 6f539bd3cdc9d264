SELECT * FROM title_director_silver
