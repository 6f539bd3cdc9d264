SELECT year, genre, CAST(rank AS INTEGER) AS rank, title_id, primary_title, average_rating, num_votes FROM (
  SELECT m.year, g.genre, m.title_id, m.primary_title, m.average_rating, m.num_votes,
         row_number() OVER (PARTITION BY m.year, g.genre ORDER BY m.average_rating DESC, m.num_votes DESC, m.title_id ASC) AS rank
  FROM movies m JOIN movie_genres g ON g.title_id = m.title_id
  WHERE m.year IS NOT NULL AND m.average_rating IS NOT NULL AND m.num_votes >= 100
) WHERE rank <= 10
