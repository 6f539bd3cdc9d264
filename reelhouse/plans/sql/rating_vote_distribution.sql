SELECT CAST(floor(average_rating) AS INTEGER) AS rating_point,
       CAST(floor(log10(num_votes)) AS INTEGER) AS votes_magnitude, count(*) AS movies
FROM movies WHERE average_rating IS NOT NULL AND num_votes >= 1
GROUP BY ALL
