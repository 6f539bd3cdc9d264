SELECT r.title_id, r.load_dt, r.average_rating, r.num_votes,
       r.num_votes - lag(r.num_votes) OVER w AS votes_gained,
       r.average_rating - lag(r.average_rating) OVER w AS rating_change,
       h.version_number AS title_version, h.primary_title, h.genres
FROM (
  SELECT *, row_number() OVER (PARTITION BY title_id, load_dt
                               ORDER BY source_file_name DESC, num_votes DESC, average_rating DESC) AS place
  FROM prep_title_ratings
  WHERE title_id IS NOT NULL AND average_rating IS NOT NULL AND num_votes IS NOT NULL
) r
LEFT JOIN dim_title_history h ON h.title_id = r.title_id AND h.version_number = (
  SELECT max(version_number) FROM dim_title_history v WHERE v.title_id = r.title_id AND v.load_ts <= r.load_dt
)
WHERE r.place = 1
WINDOW w AS (PARTITION BY r.title_id ORDER BY r.load_dt)
