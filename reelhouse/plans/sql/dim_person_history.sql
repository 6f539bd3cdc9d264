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
