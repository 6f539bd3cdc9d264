-- Shared definitions of the catalogue tables, written independently of the
-- Spark jobs in plain DuckDB SQL over the landed tables (registered as views
-- named <feed>_raw, language_codes_raw, region_codes_raw). Each query file in
-- this folder is a final SELECT placed after this WITH list.
prep_title_basics AS (
  SELECT tconst AS title_id, titleType AS title_type, primaryTitle AS primary_title,
         originalTitle AS original_title,
         CASE WHEN regexp_full_match(trim(isAdult, ' '), '-?[0-9]+') THEN TRY_CAST(trim(isAdult, ' ') AS SMALLINT) END AS is_adult,
         CASE WHEN regexp_full_match(trim(startYear, ' '), '-?[0-9]+') THEN TRY_CAST(trim(startYear, ' ') AS INTEGER) END AS start_year,
         CASE WHEN regexp_full_match(trim(endYear, ' '), '-?[0-9]+') THEN TRY_CAST(trim(endYear, ' ') AS INTEGER) END AS end_year,
         CASE WHEN regexp_full_match(trim(runtimeMinutes, ' '), '-?[0-9]+') THEN TRY_CAST(trim(runtimeMinutes, ' ') AS INTEGER) END AS runtime_minutes,
         NULLIF(genres, '\N') AS genres, load_dt, source_file_name
  FROM title_basics_raw
),
prep_name_basics AS (
  SELECT nconst AS person_id, primaryName AS primary_name,
         CASE WHEN regexp_full_match(trim(birthYear, ' '), '-?[0-9]+') THEN TRY_CAST(trim(birthYear, ' ') AS INTEGER) END AS birth_year,
         CASE WHEN regexp_full_match(trim(deathYear, ' '), '-?[0-9]+') THEN TRY_CAST(trim(deathYear, ' ') AS INTEGER) END AS death_year,
         NULLIF(primaryProfession, '\N') AS primary_profession,
         NULLIF(knownForTitles, '\N') AS known_for_titles, load_dt, source_file_name
  FROM name_basics_raw
),
prep_title_crew AS (
  SELECT tconst AS title_id, NULLIF(directors, '\N') AS directors, NULLIF(writers, '\N') AS writers,
         load_dt, source_file_name
  FROM title_crew_raw
),
prep_title_episode AS (
  SELECT tconst AS title_id, parentTconst AS parent_title_id,
         CASE WHEN regexp_full_match(trim(seasonNumber, ' '), '-?[0-9]+') THEN TRY_CAST(trim(seasonNumber, ' ') AS INTEGER) END AS season_number,
         CASE WHEN regexp_full_match(trim(episodeNumber, ' '), '-?[0-9]+') THEN TRY_CAST(trim(episodeNumber, ' ') AS INTEGER) END AS episode_number,
         load_dt, source_file_name
  FROM title_episode_raw
),
prep_title_ratings AS (
  SELECT tconst AS title_id,
         CASE WHEN regexp_full_match(trim(averageRating, ' '), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(averageRating, ' ') AS DOUBLE) END AS average_rating,
         CASE WHEN regexp_full_match(trim(numVotes, ' '), '-?[0-9]+') THEN TRY_CAST(trim(numVotes, ' ') AS BIGINT) END AS num_votes,
         load_dt, source_file_name
  FROM title_ratings_raw
),
prep_title_akas AS (
  SELECT NULLIF(titleId, '\N') AS title_id,
         CASE WHEN regexp_full_match(trim(ordering, ' '), '-?[0-9]+') THEN TRY_CAST(trim(ordering, ' ') AS INTEGER) END AS ordering,
         NULLIF(title, '\N') AS title, NULLIF(region, '\N') AS region, NULLIF(language, '\N') AS language,
         NULLIF(types, '\N') AS types, NULLIF(attributes, '\N') AS attributes,
         CASE WHEN regexp_full_match(trim(isOriginalTitle, ' '), '-?[0-9]+') THEN TRY_CAST(trim(isOriginalTitle, ' ') AS SMALLINT) END AS is_original_title,
         load_dt, source_file_name
  FROM title_akas_raw
),
prep_title_principals AS (
  SELECT NULLIF(tconst, '\N') AS title_id,
         CASE WHEN regexp_full_match(trim(ordering, ' '), '-?[0-9]+') THEN TRY_CAST(trim(ordering, ' ') AS INTEGER) END AS ordering,
         NULLIF(nconst, '\N') AS person_id, NULLIF(category, '\N') AS category, NULLIF(job, '\N') AS job,
         translate(NULLIF(characters, '\N'), '[]"', '') AS characters,
         load_dt, source_file_name
  FROM title_principals_raw
),
prep_language_codes AS (
  SELECT language, code FROM language_codes_raw WHERE language IS NOT NULL OR code IS NOT NULL
),
prep_region_codes AS (
  SELECT CASE WHEN strpos(Name, ' ') = 0 THEN Name ELSE substr(Name, 1, strpos(Name, ' ') - 1) END AS region_code,
         CASE WHEN strpos(Name, ' ') > 0 THEN substr(Name, strpos(Name, ' ') + 1) END AS region_name
  FROM region_codes_raw
),
name_profession_silver AS (
  SELECT person_id, primary_name, unnest(coalesce(string_split(primary_profession, ','), [NULL::VARCHAR])) AS profession
  FROM prep_name_basics
),
person_knownfor_title_silver AS (
  SELECT person_id, primary_name, unnest(coalesce(string_split(known_for_titles, ','), [NULL::VARCHAR])) AS known_for_title
  FROM prep_name_basics
),
title_basics_silver AS (
  SELECT title_id, title_type, primary_title, original_title, CAST(is_adult AS INTEGER) AS is_adult,
         start_year AS year, runtime_minutes,
         unnest(coalesce(string_split(genres, ','), [NULL::VARCHAR])) AS genre, load_dt, source_file_name
  FROM prep_title_basics
  WHERE start_year IS NULL OR start_year >= 1886
),
title_director_silver AS (
  SELECT title_id, unnest(coalesce(string_split(directors, ','), [NULL::VARCHAR])) AS director_id FROM prep_title_crew
),
title_writer_silver AS (
  SELECT title_id, unnest(coalesce(string_split(writers, ','), [NULL::VARCHAR])) AS writer_id FROM prep_title_crew
),
title_episode_silver AS (
  SELECT title_id, parent_title_id, season_number, episode_number FROM prep_title_episode
),
title_rating_silver AS (
  SELECT title_id, average_rating, num_votes FROM prep_title_ratings
),
title_akas_silver AS (
  SELECT title_id, ordering, title,
         CASE WHEN length(region) = 2 AND regexp_full_match(region, '[A-Za-z]{2}') THEN upper(region) END AS region,
         CASE WHEN length(language) = 2 AND regexp_full_match(language, '[A-Za-z]{2}') THEN lower(language) END AS language,
         types, attributes, is_original_title
  FROM prep_title_akas
),
title_principals_silver AS (
  SELECT title_id, ordering, person_id,
         lower(trim(NULLIF(category, '\N'), ' ')) AS category,
         trim(NULLIF(job, '\N'), ' ') AS job,
         trim(NULLIF(characters, '\N'), ' ') AS characters
  FROM prep_title_principals
),
dim_year AS (
  SELECT CAST(y AS INTEGER) AS year_key, CAST(y AS INTEGER) AS year, CAST(floor(y / 10) * 10 AS INTEGER) AS decade
  FROM range(1875, 2026) AS r(y)
),
dim_genre AS (
  SELECT CAST(dense_rank() OVER (ORDER BY genre_name) AS INTEGER) AS genre_key, genre_name
  FROM (SELECT DISTINCT genre AS genre_name FROM title_basics_silver WHERE genre IS NOT NULL)
),
role_names AS (
  SELECT category AS role_name, 'job' AS tag FROM title_principals_silver WHERE category IS NOT NULL
  UNION ALL
  SELECT trim(profession, ' '), 'profession' FROM name_profession_silver WHERE trim(profession, ' ') <> ''
),
dim_role AS (
  SELECT CAST(dense_rank() OVER (ORDER BY role_name) AS INTEGER) AS role_key, role_name,
         CASE WHEN count(DISTINCT tag) > 1 THEN 'both' ELSE min(tag) END AS role_source
  FROM role_names GROUP BY role_name
),
person_profession AS (
  SELECT person_id, max(primary_name) AS person_name,
         string_agg(DISTINCT CASE WHEN trim(profession, ' ') <> '' THEN trim(profession, ' ') END, ','
                    ORDER BY CASE WHEN trim(profession, ' ') <> '' THEN trim(profession, ' ') END) AS profession
  FROM name_profession_silver GROUP BY person_id
),
person_known AS (
  SELECT person_id, string_agg(DISTINCT known_for_title, ',' ORDER BY known_for_title) AS known_for_titles
  FROM person_knownfor_title_silver WHERE known_for_title IS NOT NULL GROUP BY person_id
),
dim_person AS (
  SELECT CAST(dense_rank() OVER (ORDER BY p.person_id) AS INTEGER) AS person_key, p.person_id, p.person_name,
         p.profession, coalesce(k.known_for_titles, '') AS known_for_titles
  FROM person_profession p LEFT JOIN person_known k ON k.person_id = p.person_id
  WHERE p.profession IS NOT NULL
),
listed_languages AS (
  SELECT lower(trim(code, ' ')) AS language_code, trim(language, ' ') AS language_name FROM prep_language_codes
),
dim_language AS (
  SELECT language_code, language_name FROM listed_languages
  UNION ALL
  SELECT DISTINCT language, NULL FROM title_akas_silver
  WHERE language IS NOT NULL
    AND language NOT IN (SELECT language_code FROM listed_languages WHERE language_code IS NOT NULL)
),
listed_regions AS (
  SELECT upper(trim(region_code, ' ')) AS region_code, trim(region_name, ' ') AS region_name FROM prep_region_codes
),
dim_region AS (
  SELECT region_code, region_name FROM listed_regions
  UNION ALL
  SELECT DISTINCT region, NULL FROM title_akas_silver
  WHERE region IS NOT NULL
    AND region NOT IN (SELECT region_code FROM listed_regions WHERE region_code IS NOT NULL)
),
history_versions AS (
  SELECT title_id, title_type, primary_title, original_title, is_adult, year, runtime_minutes, load_dt,
         coalesce(string_agg(DISTINCT genre, ',' ORDER BY genre), '') AS genres
  FROM title_basics_silver
  GROUP BY title_id, title_type, primary_title, original_title, is_adult, year, runtime_minutes, load_dt
),
history_rows AS (
  SELECT v.*, e.parent_title_id, e.season_number, e.episode_number
  FROM history_versions v LEFT JOIN title_episode_silver e ON e.title_id = v.title_id
  WHERE v.title_id IS NOT NULL
),
dim_title_history AS (
  SELECT title_id, season_number, episode_number, parent_title_id, original_title, primary_title, title_type,
         is_adult, year, runtime_minutes, genres,
         CAST(timezone('UTC', load_dt) AS DATE) AS effective_start_date,
         lead(CAST(timezone('UTC', load_dt) AS DATE)) OVER w AS effective_end_date,
         CASE WHEN lead(1) OVER w IS NULL THEN 1 ELSE 0 END AS is_current_flag,
         CAST(row_number() OVER w AS INTEGER) AS version_number,
         load_dt AS load_ts
  FROM history_rows
  WINDOW w AS (PARTITION BY title_id ORDER BY load_dt NULLS FIRST, genres NULLS FIRST, runtime_minutes NULLS FIRST,
               primary_title NULLS FIRST, original_title NULLS FIRST, title_type NULLS FIRST, is_adult NULLS FIRST,
               year NULLS FIRST, parent_title_id NULLS FIRST, season_number NULLS FIRST, episode_number NULLS FIRST)
),
dim_title AS (
  SELECT CAST(dense_rank() OVER (ORDER BY title_id) AS INTEGER) AS title_key, season_number, episode_number,
         parent_title_id, title_id, original_title, primary_title, title_type, is_adult, year, runtime_minutes,
         genres, effective_start_date, effective_end_date, is_current_flag, version_number, load_ts
  FROM dim_title_history WHERE is_current_flag = 1
),
latest_ratings AS (
  SELECT title_id, average_rating, num_votes, load_dt FROM (
    SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY load_dt DESC, source_file_name DESC,
                                 num_votes DESC, average_rating DESC) AS rn
    FROM prep_title_ratings
    WHERE title_id IS NOT NULL AND average_rating IS NOT NULL AND num_votes IS NOT NULL
  ) WHERE rn = 1
),
movies AS (
  SELECT d.title_id, d.title_key, d.primary_title, d.year, d.is_adult, d.runtime_minutes, d.genres,
         r.average_rating, r.num_votes
  FROM dim_title d LEFT JOIN latest_ratings r ON r.title_id = d.title_id
  WHERE d.title_type = 'movie'
),
movie_genres AS (
  SELECT DISTINCT title_id, trim(g, ' ') AS genre
  FROM (SELECT title_id, unnest(string_split(genres, ',')) AS g FROM movies)
  WHERE trim(g, ' ') <> ''
),
movie_regions AS (
  SELECT DISTINCT a.title_id, a.region AS region_code
  FROM title_akas_silver a JOIN movies m ON m.title_id = a.title_id WHERE a.region IS NOT NULL
),
movie_languages AS (
  SELECT DISTINCT a.title_id, a.language AS language_code
  FROM title_akas_silver a JOIN movies m ON m.title_id = a.title_id WHERE a.language IS NOT NULL
),
fact_title_credit AS (
  SELECT CAST(dense_rank() OVER (ORDER BY t.title_key, p.person_key, r.role_key, y.year_key) AS INTEGER) AS title_credit_id,
         t.title_key, p.person_key, r.role_key, y.year_key, s.ordering AS credit_order, s.characters
  FROM title_principals_silver s
  JOIN dim_title t ON t.title_id = s.title_id
  JOIN dim_person p ON p.person_id = s.person_id
  JOIN dim_role r ON r.role_name = s.category
  JOIN dim_year y ON y.year = t.year
),
fact_title_rating AS (
  SELECT CAST(dense_rank() OVER (ORDER BY t.title_key) AS INTEGER) AS rating_id, t.title_key, y.year_key,
         s.average_rating, s.num_votes
  FROM title_rating_silver s
  JOIN dim_title t ON t.title_id = s.title_id
  JOIN dim_year y ON y.year = t.year
),
bridge_title_genre AS (
  SELECT CAST(dense_rank() OVER (ORDER BY title_key, genre_key) AS INTEGER) AS title_genre_key, title_key, genre_key
  FROM (
    SELECT DISTINCT t.title_key, g.genre_key
    FROM title_basics_silver s
    JOIN dim_title t ON t.title_id = s.title_id
    JOIN dim_genre g ON lower(trim(g.genre_name, ' ')) = lower(trim(s.genre, ' '))
    WHERE s.genre IS NOT NULL
  )
),
bridge_title_region_language AS (
  SELECT CAST(dense_rank() OVER (ORDER BY title_key, region_code, language_code) AS INTEGER) AS title_region_language_key,
         title_key, region_code, language_code
  FROM (
    SELECT DISTINCT t.title_key, a.region AS region_code, a.language AS language_code
    FROM title_akas_silver a
    JOIN dim_title t ON t.title_id = a.title_id
    WHERE a.region IN (SELECT region_code FROM dim_region)
      AND a.language IN (SELECT language_code FROM dim_language)
  )
),
fact_title_crew AS (
  SELECT DISTINCT t.title_key, p.person_key, c.crew_role
  FROM (
    SELECT title_id, director_id AS person_id, 'director' AS crew_role FROM title_director_silver
    UNION ALL
    SELECT title_id, writer_id, 'writer' FROM title_writer_silver
  ) c
  JOIN dim_title t ON t.title_id = c.title_id
  JOIN dim_person p ON p.person_id = c.person_id
)
