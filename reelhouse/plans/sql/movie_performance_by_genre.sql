SELECT genre, count(*) AS movies, count(average_rating) AS rated_movies,
       CAST(coalesce(sum(num_votes), 0) AS BIGINT) AS total_votes, avg(average_rating) AS mean_rating
FROM (SELECT g.genre, m.title_id, m.average_rating, m.num_votes FROM movie_genres g JOIN movies m ON m.title_id = g.title_id) GROUP BY genre
