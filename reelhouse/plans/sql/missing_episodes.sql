SELECT g.parent_title_id, s.primary_title AS series_title, g.season_number,
       CAST(min(n) AS INTEGER) AS first_missing, CAST(max(n) AS INTEGER) AS last_missing, count(*) AS missing
FROM (
  SELECT parent_title_id, season_number, n,
         n - row_number() OVER (PARTITION BY parent_title_id, season_number ORDER BY n) AS run
  FROM (
    SELECT parent_title_id, season_number, unnest(range(1, max(episode_number))) AS n
    FROM dim_title WHERE parent_title_id IS NOT NULL AND season_number IS NOT NULL AND episode_number >= 1
    GROUP BY parent_title_id, season_number
  ) a
  WHERE NOT EXISTS (SELECT 1 FROM dim_title d WHERE d.parent_title_id = a.parent_title_id
                    AND d.season_number = a.season_number AND d.episode_number = a.n)
) g
LEFT JOIN dim_title s ON s.title_id = g.parent_title_id
GROUP BY g.parent_title_id, s.primary_title, g.season_number, g.run
