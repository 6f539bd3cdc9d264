SELECT year, count(*) AS rated_movies, CAST(sum(num_votes) AS BIGINT) AS total_votes,
       CASE WHEN sum(num_votes) <> 0 THEN sum(average_rating * num_votes) / sum(num_votes) END AS weighted_rating
FROM movies WHERE year IS NOT NULL AND average_rating IS NOT NULL GROUP BY year
