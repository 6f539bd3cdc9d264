SELECT e.parent_title_id, p.title_key AS series_title_key, e.season_number,
       count(DISTINCT e.title_id) AS episodes, count(r.average_rating) AS rated_episodes,
       CAST(coalesce(sum(r.num_votes), 0) AS BIGINT) AS total_votes, avg(r.average_rating) AS mean_rating,
       CASE WHEN sum(r.num_votes) <> 0 THEN sum(r.average_rating * r.num_votes) / sum(r.num_votes) END AS weighted_rating
FROM dim_title e
LEFT JOIN latest_ratings r ON r.title_id = e.title_id
LEFT JOIN dim_title p ON p.title_id = e.parent_title_id
WHERE e.parent_title_id IS NOT NULL
GROUP BY e.parent_title_id, p.title_key, e.season_number
