SELECT language_code, count(DISTINCT title_id) AS movies FROM movie_languages GROUP BY language_code
