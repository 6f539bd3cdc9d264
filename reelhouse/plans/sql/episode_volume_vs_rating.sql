SELECT band, count(*) AS series, count(r.average_rating) AS rated_series, avg(r.average_rating) AS mean_rating,
       CASE WHEN sum(r.num_votes) <> 0 THEN sum(r.average_rating * r.num_votes) / sum(r.num_votes) END AS weighted_rating
FROM (
  SELECT e.parent_title_id,
         CASE WHEN e.episodes BETWEEN 1 AND 9 THEN '1-9' WHEN e.episodes BETWEEN 10 AND 49 THEN '10-49'
              WHEN e.episodes BETWEEN 50 AND 199 THEN '50-199' ELSE '200+' END AS band
  FROM (SELECT parent_title_id, count(DISTINCT title_id) AS episodes FROM dim_title
        WHERE parent_title_id IS NOT NULL GROUP BY parent_title_id) e
  JOIN dim_title s ON s.title_id = e.parent_title_id
) x LEFT JOIN latest_ratings r ON r.title_id = x.parent_title_id
GROUP BY band
