SELECT g.genre, count(*) AS movies, count(m.runtime_minutes) AS timed_movies,
       avg(m.runtime_minutes) AS mean_runtime, CAST(median(m.runtime_minutes) AS DOUBLE) AS median_runtime
FROM movie_genres g JOIN movies m ON m.title_id = g.title_id
GROUP BY g.genre
