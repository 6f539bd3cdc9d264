SELECT c.year, c.movies, p.movies AS previous_movies, c.movies - p.movies AS change,
       CASE WHEN p.movies <> 0 THEN (c.movies - p.movies) / p.movies END AS relative_change
FROM (SELECT year, count(*) AS movies FROM movies WHERE year IS NOT NULL GROUP BY year) c
LEFT JOIN (SELECT year, count(*) AS movies FROM movies WHERE year IS NOT NULL GROUP BY year) p ON p.year = c.year - 1
