SELECT region_code, count(*) AS rated_movies, CAST(sum(num_votes) AS BIGINT) AS total_votes,
       CASE WHEN sum(num_votes) <> 0 THEN sum(average_rating * num_votes) / sum(num_votes) END AS weighted_rating
FROM (SELECT r.region_code, m.title_id, m.average_rating, m.num_votes FROM movie_regions r JOIN movies m ON m.title_id = r.title_id) WHERE average_rating IS NOT NULL GROUP BY region_code
