SELECT e.parent_title_id, p.primary_title AS series_title, e.seasons, e.episodes,
       CASE WHEN e.seasons > 0 THEN e.episodes / e.seasons END AS episodes_per_season
FROM (SELECT parent_title_id, count(DISTINCT season_number) AS seasons, count(DISTINCT title_id) AS episodes
      FROM dim_title WHERE parent_title_id IS NOT NULL GROUP BY parent_title_id) e
LEFT JOIN dim_title p ON p.title_id = e.parent_title_id
