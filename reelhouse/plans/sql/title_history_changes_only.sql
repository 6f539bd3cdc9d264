SELECT title_id, season_number, episode_number, parent_title_id, original_title, primary_title, title_type,
       is_adult, year, runtime_minutes, genres, effective_start_date,
       lead(effective_start_date) OVER w AS effective_end_date,
       CASE WHEN lead(1) OVER w IS NULL THEN 1 ELSE 0 END AS is_current_flag,
       CAST(row_number() OVER w AS INTEGER) AS version_number, load_ts
FROM (
  SELECT *, (lag(1) OVER p IS NOT NULL
             AND season_number IS NOT DISTINCT FROM lag(season_number) OVER p
             AND episode_number IS NOT DISTINCT FROM lag(episode_number) OVER p
             AND parent_title_id IS NOT DISTINCT FROM lag(parent_title_id) OVER p
             AND original_title IS NOT DISTINCT FROM lag(original_title) OVER p
             AND primary_title IS NOT DISTINCT FROM lag(primary_title) OVER p
             AND title_type IS NOT DISTINCT FROM lag(title_type) OVER p
             AND is_adult IS NOT DISTINCT FROM lag(is_adult) OVER p
             AND year IS NOT DISTINCT FROM lag(year) OVER p
             AND runtime_minutes IS NOT DISTINCT FROM lag(runtime_minutes) OVER p
             AND genres IS NOT DISTINCT FROM lag(genres) OVER p) AS same
  FROM dim_title_history
  WINDOW p AS (PARTITION BY title_id ORDER BY version_number)
) WHERE NOT same
WINDOW w AS (PARTITION BY title_id ORDER BY version_number)
