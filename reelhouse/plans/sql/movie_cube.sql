, wide AS (
  SELECT m.title_id, m.average_rating, m.num_votes, g.genre, r.region_code, CAST(floor(m.year / 10) * 10 AS INTEGER) AS decade
  FROM movies m LEFT JOIN movie_genres g USING (title_id) LEFT JOIN movie_regions r USING (title_id)
), cells AS (
  SELECT DISTINCT title_id, average_rating, num_votes, CASE WHEN by_genre THEN genre END AS genre,
         CASE WHEN by_region THEN region_code END AS region_code, CASE WHEN by_decade THEN decade END AS decade
  FROM wide, (VALUES (true), (false)) a(by_genre), (VALUES (true), (false)) b(by_region), (VALUES (true), (false)) c(by_decade)
  WHERE (genre IS NOT NULL OR NOT by_genre) AND (region_code IS NOT NULL OR NOT by_region) AND (decade IS NOT NULL OR NOT by_decade)
)
SELECT genre, region_code, decade, count(*) AS movies, count(average_rating) AS rated_movies,
       CAST(coalesce(sum(num_votes), 0) AS BIGINT) AS total_votes,
       sum(average_rating * num_votes) / nullif(sum(CASE WHEN average_rating IS NOT NULL THEN num_votes END), 0) AS weighted_rating
FROM cells GROUP BY genre, region_code, decade
