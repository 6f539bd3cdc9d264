, rated AS (
  SELECT g.genre, m.title_id, m.primary_title, m.average_rating, m.num_votes
  FROM movies m JOIN movie_genres g USING (title_id) WHERE m.average_rating IS NOT NULL AND m.num_votes >= 1
)
SELECT genre, title_id, primary_title, average_rating, num_votes, genre_rating, genre_votes,
       (num_votes * average_rating + genre_votes * genre_rating) / (num_votes + genre_votes) AS adjusted_rating
FROM rated JOIN (
  SELECT genre, avg(average_rating) AS genre_rating, median(num_votes)::DOUBLE AS genre_votes FROM rated GROUP BY genre
) USING (genre)
