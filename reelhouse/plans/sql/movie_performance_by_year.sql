SELECT year, count(*) AS movies, count(average_rating) AS rated_movies,
       CAST(coalesce(sum(num_votes), 0) AS BIGINT) AS total_votes, avg(average_rating) AS mean_rating
FROM (SELECT year, title_id, average_rating, num_votes FROM movies WHERE year IS NOT NULL) GROUP BY year
