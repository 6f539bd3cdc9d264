SELECT c.year, c.total_votes, p.total_votes AS previous_votes, c.total_votes - p.total_votes AS change,
       CASE WHEN p.total_votes <> 0 THEN (c.total_votes - p.total_votes) / p.total_votes END AS relative_change
FROM (SELECT year, CAST(sum(num_votes) AS BIGINT) AS total_votes FROM movies
      WHERE year IS NOT NULL AND average_rating IS NOT NULL GROUP BY year) c
LEFT JOIN (SELECT year, CAST(sum(num_votes) AS BIGINT) AS total_votes FROM movies
      WHERE year IS NOT NULL AND average_rating IS NOT NULL GROUP BY year) p ON p.year = c.year - 1
