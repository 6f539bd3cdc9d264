SELECT feed, column_name, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL OR value = '\N') AS missing,
       count(DISTINCT value) FILTER (WHERE value <> '\N') AS distinct_values,
       min(value) FILTER (WHERE value <> '\N') AS min_value,
       max(value) FILTER (WHERE value <> '\N') AS max_value,
       CAST(min(length(value)) FILTER (WHERE value <> '\N') AS INTEGER) AS min_length,
       CAST(max(length(value)) FILTER (WHERE value <> '\N') AS INTEGER) AS max_length,
       count(num) AS numeric_values, avg(num) AS mean, CAST(median(num) AS DOUBLE) AS median, stddev_samp(num) AS stddev
FROM (
  SELECT feed, column_name, value,
         CASE WHEN value <> '\N' AND regexp_full_match(trim(value, ' '), '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(trim(value, ' ') AS DOUBLE) END AS num
  FROM (
  SELECT 'title_basics_raw' AS feed, column_name, value FROM (SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres FROM title_basics_raw) UNPIVOT INCLUDE NULLS (value FOR column_name IN (tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres))
  UNION ALL
  SELECT 'name_basics_raw', column_name, value FROM (SELECT nconst, primaryName, birthYear, deathYear, primaryProfession, knownForTitles FROM name_basics_raw) UNPIVOT INCLUDE NULLS (value FOR column_name IN (nconst, primaryName, birthYear, deathYear, primaryProfession, knownForTitles))
  UNION ALL
  SELECT 'title_crew_raw', column_name, value FROM (SELECT tconst, directors, writers FROM title_crew_raw) UNPIVOT INCLUDE NULLS (value FOR column_name IN (tconst, directors, writers))
  UNION ALL
  SELECT 'title_episode_raw', column_name, value FROM (SELECT tconst, parentTconst, seasonNumber, episodeNumber FROM title_episode_raw) UNPIVOT INCLUDE NULLS (value FOR column_name IN (tconst, parentTconst, seasonNumber, episodeNumber))
  UNION ALL
  SELECT 'title_ratings_raw', column_name, value FROM (SELECT tconst, averageRating, numVotes FROM title_ratings_raw) UNPIVOT INCLUDE NULLS (value FOR column_name IN (tconst, averageRating, numVotes))
  UNION ALL
  SELECT 'title_akas_raw', column_name, value FROM (SELECT titleId, ordering, title, region, language, types, attributes, isOriginalTitle FROM title_akas_raw) UNPIVOT INCLUDE NULLS (value FOR column_name IN (titleId, ordering, title, region, language, types, attributes, isOriginalTitle))
  UNION ALL
  SELECT 'title_principals_raw', column_name, value FROM (SELECT tconst, ordering, nconst, category, job, characters FROM title_principals_raw) UNPIVOT INCLUDE NULLS (value FOR column_name IN (tconst, ordering, nconst, category, job, characters))
)
)
GROUP BY feed, column_name
