SELECT title_id, count(DISTINCT region) AS regions, count(DISTINCT language) AS languages,
       count(DISTINCT ordering) AS akas
FROM title_akas_silver WHERE title_id IS NOT NULL GROUP BY title_id
