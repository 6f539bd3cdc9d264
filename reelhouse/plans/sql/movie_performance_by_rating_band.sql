SELECT rating_band, count(*) AS movies, count(average_rating) AS rated_movies,
       CAST(coalesce(sum(num_votes), 0) AS BIGINT) AS total_votes, avg(average_rating) AS mean_rating
FROM (SELECT CAST(floor(average_rating) AS INTEGER) AS rating_band, title_id, average_rating, num_votes FROM movies WHERE average_rating IS NOT NULL) GROUP BY rating_band
