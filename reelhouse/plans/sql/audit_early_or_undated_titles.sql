SELECT title_id, title_type, primary_title, start_year, load_dt, source_file_name FROM (
  SELECT tconst AS title_id, titleType AS title_type, primaryTitle AS primary_title,
         CASE WHEN regexp_full_match(trim(startYear, ' '), '-?[0-9]+') THEN TRY_CAST(trim(startYear, ' ') AS INTEGER) END AS start_year,
         startYear IS NULL OR startYear = '\N' AS missing, load_dt, source_file_name
  FROM title_basics_raw
) WHERE missing OR start_year <= 1890
