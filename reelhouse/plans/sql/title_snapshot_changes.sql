SELECT coalesce(n.title_id, o.title_id) AS title_id,
       CASE WHEN o.title_id IS NULL THEN 'insert' WHEN n.title_id IS NULL THEN 'delete' ELSE 'update' END AS change_type
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY load_dt DESC, source_file_name DESC,
        title_type DESC NULLS LAST, primary_title DESC NULLS LAST, original_title DESC NULLS LAST, is_adult DESC NULLS LAST,
        start_year DESC NULLS LAST, end_year DESC NULLS LAST, runtime_minutes DESC NULLS LAST, genres DESC NULLS LAST) AS rn
      FROM prep_title_basics WHERE load_dt <= TIMESTAMPTZ '2025-03-01 00:00:00+00') WHERE rn = 1) o
FULL JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY load_dt DESC, source_file_name DESC,
        title_type DESC NULLS LAST, primary_title DESC NULLS LAST, original_title DESC NULLS LAST, is_adult DESC NULLS LAST,
        start_year DESC NULLS LAST, end_year DESC NULLS LAST, runtime_minutes DESC NULLS LAST, genres DESC NULLS LAST) AS rn
      FROM prep_title_basics WHERE load_dt <= TIMESTAMPTZ '2025-12-06 00:00:00+00') WHERE rn = 1) n
  ON n.title_id = o.title_id
WHERE o.title_id IS NULL OR n.title_id IS NULL
   OR o.title_type IS DISTINCT FROM n.title_type OR o.primary_title IS DISTINCT FROM n.primary_title
   OR o.original_title IS DISTINCT FROM n.original_title OR o.is_adult IS DISTINCT FROM n.is_adult
   OR o.start_year IS DISTINCT FROM n.start_year OR o.end_year IS DISTINCT FROM n.end_year
   OR o.runtime_minutes IS DISTINCT FROM n.runtime_minutes OR o.genres IS DISTINCT FROM n.genres
