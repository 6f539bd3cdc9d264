SELECT feed, column_name, non_missing, unparseable, min_int, max_int, max_length,
       CASE WHEN non_missing > 0 AND unparseable = 0 AND min_int >= -32768 AND max_int <= 32767 THEN 'SMALLINT'
            WHEN non_missing > 0 AND unparseable = 0 AND min_int >= -2147483648 AND max_int <= 2147483647 THEN 'INT'
            WHEN non_missing > 0 AND unparseable = 0 AND min_int IS NOT NULL THEN 'BIGINT'
            ELSE 'STRING' END AS narrow_type
FROM (
  SELECT feed, column_name,
         count(*) FILTER (WHERE present) AS non_missing,
         count(*) FILTER (WHERE present AND NOT regexp_full_match(trim(value, ' '), '-?[0-9]+')) AS unparseable,
         min(TRY_CAST(trim(value, ' ') AS BIGINT)) FILTER (WHERE present AND regexp_full_match(trim(value, ' '), '-?[0-9]+')) AS min_int,
         max(TRY_CAST(trim(value, ' ') AS BIGINT)) FILTER (WHERE present AND regexp_full_match(trim(value, ' '), '-?[0-9]+')) AS max_int,
         CAST(max(length(value)) FILTER (WHERE present) AS INTEGER) AS max_length
  FROM (SELECT *, value IS NOT NULL AND value <> '\N' AS present FROM (
  SELECT 'title_akas_raw' AS feed, column_name, value FROM (SELECT titleId, ordering, title, region, language, types, attributes, isOriginalTitle FROM title_akas_raw) UNPIVOT INCLUDE NULLS (value FOR column_name IN (titleId, ordering, title, region, language, types, attributes, isOriginalTitle))
  UNION ALL
  SELECT 'title_principals_raw', column_name, value FROM (SELECT tconst, ordering, nconst, category, job, characters FROM title_principals_raw) UNPIVOT INCLUDE NULLS (value FOR column_name IN (tconst, ordering, nconst, category, job, characters))
))
  GROUP BY feed, column_name
)
