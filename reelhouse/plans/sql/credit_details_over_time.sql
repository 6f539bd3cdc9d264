, title_changes AS (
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
), person_changes AS (
SELECT person_id, primary_name, birth_year, death_year, primary_profession, known_for_titles,
       CAST(timezone('UTC', load_dt) AS DATE) AS effective_start_date,
       lead(CAST(timezone('UTC', load_dt) AS DATE)) OVER w AS effective_end_date,
       CASE WHEN lead(1) OVER w IS NULL THEN 1 ELSE 0 END AS is_current_flag,
       CAST(row_number() OVER w AS INTEGER) AS version_number
FROM (
  SELECT *, (lag(1) OVER p IS NOT NULL
             AND primary_name IS NOT DISTINCT FROM lag(primary_name) OVER p
             AND birth_year IS NOT DISTINCT FROM lag(birth_year) OVER p
             AND death_year IS NOT DISTINCT FROM lag(death_year) OVER p
             AND primary_profession IS NOT DISTINCT FROM lag(primary_profession) OVER p
             AND known_for_titles IS NOT DISTINCT FROM lag(known_for_titles) OVER p) AS same
  FROM (SELECT DISTINCT person_id, primary_name, birth_year, death_year, primary_profession, known_for_titles, load_dt
        FROM prep_name_basics WHERE person_id IS NOT NULL)
  WINDOW p AS (PARTITION BY person_id ORDER BY load_dt NULLS FIRST, primary_name NULLS FIRST, birth_year NULLS FIRST,
               death_year NULLS FIRST, primary_profession NULLS FIRST, known_for_titles NULLS FIRST)
) WHERE NOT same
WINDOW w AS (PARTITION BY person_id ORDER BY load_dt NULLS FIRST, primary_name NULLS FIRST, birth_year NULLS FIRST,
             death_year NULLS FIRST, primary_profession NULLS FIRST, known_for_titles NULLS FIRST)
), credits AS (
  SELECT DISTINCT title_id, person_id, category FROM title_principals_silver
  WHERE title_id IS NOT NULL AND person_id IS NOT NULL AND category IS NOT NULL
)
SELECT c.title_id, c.person_id, c.category, greatest(t.effective_start_date, p.effective_start_date) AS valid_from,
       least(t.effective_end_date, p.effective_end_date) AS valid_to, t.version_number AS title_version,
       p.version_number AS person_version, t.primary_title, t.genres, p.primary_name AS person_name
FROM credits c
JOIN title_changes t ON t.title_id = c.title_id
JOIN person_changes p ON p.person_id = c.person_id
WHERE greatest(t.effective_start_date, p.effective_start_date)
      < least(coalesce(t.effective_end_date, DATE '9999-12-31'), coalesce(p.effective_end_date, DATE '9999-12-31'))
