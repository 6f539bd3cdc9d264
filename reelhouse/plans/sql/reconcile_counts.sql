SELECT * FROM (
  WITH raw AS (SELECT DISTINCT tconst AS title_id FROM title_basics_raw WHERE tconst IS NOT NULL),
       silver AS (SELECT DISTINCT title_id FROM title_basics_silver WHERE title_id IS NOT NULL),
       cur AS (SELECT DISTINCT title_id FROM dim_title),
       rated AS (SELECT DISTINCT d.title_id FROM dim_title d JOIN fact_title_rating f ON f.title_key = d.title_key),
       credited AS (SELECT DISTINCT d.title_id FROM dim_title d JOIN fact_title_credit f ON f.title_key = d.title_key)
  SELECT 'raw' AS stage, CAST(NULL AS VARCHAR) AS parent_stage, (SELECT count(*) FROM raw) AS titles, CAST(NULL AS BIGINT) AS lost
  UNION ALL SELECT 'silver', 'raw', (SELECT count(*) FROM silver), (SELECT count(*) FROM raw WHERE title_id NOT IN (SELECT title_id FROM silver))
  UNION ALL SELECT 'current', 'silver', (SELECT count(*) FROM cur), (SELECT count(*) FROM silver WHERE title_id NOT IN (SELECT title_id FROM cur))
  UNION ALL SELECT 'rated', 'current', (SELECT count(*) FROM rated), (SELECT count(*) FROM cur WHERE title_id NOT IN (SELECT title_id FROM rated))
  UNION ALL SELECT 'credited', 'current', (SELECT count(*) FROM credited), (SELECT count(*) FROM cur WHERE title_id NOT IN (SELECT title_id FROM credited))
)
