SELECT region_code, count(DISTINCT title_id) AS movies FROM movie_regions GROUP BY region_code
