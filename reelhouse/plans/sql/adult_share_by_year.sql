SELECT year, count(*) AS movies, count(*) FILTER (WHERE is_adult = 1) AS adult_movies,
       count(*) FILTER (WHERE is_adult IS DISTINCT FROM 1) AS other_movies,
       (count(*) FILTER (WHERE is_adult = 1)) / count(*) AS adult_share
FROM movies WHERE year IS NOT NULL GROUP BY year
