SELECT 'title_basics_raw' AS feed, source_file_name, count(*) AS rows, count(DISTINCT t) AS distinct_rows,
       count(*) - count(DISTINCT t) AS surplus_rows
FROM (SELECT source_file_name, title_basics_raw AS t FROM title_basics_raw) GROUP BY source_file_name
UNION ALL
SELECT 'name_basics_raw' AS feed, source_file_name, count(*) AS rows, count(DISTINCT t) AS distinct_rows,
       count(*) - count(DISTINCT t) AS surplus_rows
FROM (SELECT source_file_name, name_basics_raw AS t FROM name_basics_raw) GROUP BY source_file_name
UNION ALL
SELECT 'title_crew_raw' AS feed, source_file_name, count(*) AS rows, count(DISTINCT t) AS distinct_rows,
       count(*) - count(DISTINCT t) AS surplus_rows
FROM (SELECT source_file_name, title_crew_raw AS t FROM title_crew_raw) GROUP BY source_file_name
UNION ALL
SELECT 'title_episode_raw' AS feed, source_file_name, count(*) AS rows, count(DISTINCT t) AS distinct_rows,
       count(*) - count(DISTINCT t) AS surplus_rows
FROM (SELECT source_file_name, title_episode_raw AS t FROM title_episode_raw) GROUP BY source_file_name
UNION ALL
SELECT 'title_ratings_raw' AS feed, source_file_name, count(*) AS rows, count(DISTINCT t) AS distinct_rows,
       count(*) - count(DISTINCT t) AS surplus_rows
FROM (SELECT source_file_name, title_ratings_raw AS t FROM title_ratings_raw) GROUP BY source_file_name
UNION ALL
SELECT 'title_akas_raw' AS feed, source_file_name, count(*) AS rows, count(DISTINCT t) AS distinct_rows,
       count(*) - count(DISTINCT t) AS surplus_rows
FROM (SELECT source_file_name, title_akas_raw AS t FROM title_akas_raw) GROUP BY source_file_name
UNION ALL
SELECT 'title_principals_raw' AS feed, source_file_name, count(*) AS rows, count(DISTINCT t) AS distinct_rows,
       count(*) - count(DISTINCT t) AS surplus_rows
FROM (SELECT source_file_name, title_principals_raw AS t FROM title_principals_raw) GROUP BY source_file_name
