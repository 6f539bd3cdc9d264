SELECT title_id, load_dt, source_file_name, len(failed_rules) = 0 AS passed, failed_rules FROM (
  SELECT tconst AS title_id, load_dt, source_file_name,
         list_sort(list_filter([
           CASE WHEN NOT coalesce(regexp_full_match(tconst, 'tt[0-9]{7,}'), false) THEN 'id_format' END,
           CASE WHEN NOT coalesce(trim(primaryTitle, ' ') <> '', false) THEN 'title_present' END,
           CASE WHEN NOT coalesce(titleType IN ('movie', 'short', 'tvSeries', 'tvEpisode', 'tvMovie', 'video', 'videoGame', 'tvMiniSeries', 'tvSpecial', 'tvShort', 'tvPilot'), false) THEN 'type_known' END,
           CASE WHEN NOT coalesce(startYear = '\N' OR start_year IS NOT NULL, false) THEN 'year_parsed' END,
           CASE WHEN NOT coalesce(start_year IS NULL OR start_year BETWEEN 1874 AND 2025, false) THEN 'year_range' END,
           CASE WHEN NOT coalesce(runtimeMinutes = '\N' OR runtime_minutes IS NOT NULL, false) THEN 'runtime_parsed' END,
           CASE WHEN NOT coalesce(runtime_minutes IS NULL OR runtime_minutes BETWEEN 1 AND 1440, false) THEN 'runtime_range' END
         ], lambda x: x IS NOT NULL)) AS failed_rules
  FROM (
    SELECT *,
           CASE WHEN regexp_full_match(trim(startYear, ' '), '-?[0-9]+') THEN TRY_CAST(trim(startYear, ' ') AS INTEGER) END AS start_year,
           CASE WHEN regexp_full_match(trim(runtimeMinutes, ' '), '-?[0-9]+') THEN TRY_CAST(trim(runtimeMinutes, ' ') AS INTEGER) END AS runtime_minutes
    FROM title_basics_raw
  )
)
