SELECT title_id, category, count(*) AS credits, count(DISTINCT person_id) AS people,
       count(DISTINCT job) AS jobs, count(DISTINCT characters) AS characters,
       count(*) / sum(count(*)) OVER (PARTITION BY title_id) AS credit_share
FROM (SELECT DISTINCT * FROM title_principals_silver WHERE title_id IS NOT NULL AND category IS NOT NULL)
GROUP BY title_id, category
