SELECT s.year, g.genre, count(*) AS series, count(r.average_rating) AS rated_series,
       CAST(sum(r.num_votes) AS BIGINT) AS total_votes,
       CASE WHEN sum(r.num_votes) <> 0 THEN sum(r.average_rating * r.num_votes) / sum(r.num_votes) END AS weighted_rating
FROM dim_title s
JOIN (SELECT DISTINCT title_id, trim(g, ' ') AS genre
      FROM (SELECT title_id, unnest(string_split(genres, ',')) AS g FROM dim_title) WHERE trim(g, ' ') <> '') g
  ON g.title_id = s.title_id
LEFT JOIN latest_ratings r ON r.title_id = s.title_id
WHERE s.title_type IN ('tvSeries', 'tvMiniSeries') AND s.year IS NOT NULL
GROUP BY s.year, g.genre
