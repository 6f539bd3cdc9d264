, judged AS (
  SELECT 'title_basics' AS feed, source_file_name, NOT coalesce(regexp_full_match(tconst, 'tt[0-9]{7,}'), false) AS bad_id,
         coalesce((isAdult <> '\N' AND (NOT regexp_full_match(trim(isAdult, ' '), '-?[0-9]+') OR TRY_CAST(trim(isAdult, ' ') AS SMALLINT) IS NULL)), false) OR coalesce((startYear <> '\N' AND (NOT regexp_full_match(trim(startYear, ' '), '-?[0-9]+') OR TRY_CAST(trim(startYear, ' ') AS INTEGER) IS NULL)), false) OR coalesce((endYear <> '\N' AND (NOT regexp_full_match(trim(endYear, ' '), '-?[0-9]+') OR TRY_CAST(trim(endYear, ' ') AS INTEGER) IS NULL)), false) OR coalesce((runtimeMinutes <> '\N' AND (NOT regexp_full_match(trim(runtimeMinutes, ' '), '-?[0-9]+') OR TRY_CAST(trim(runtimeMinutes, ' ') AS INTEGER) IS NULL)), false) AS bad_number,
         genres IS NULL AS short
  FROM title_basics_raw
  UNION ALL
  SELECT 'name_basics' AS feed, source_file_name, NOT coalesce(regexp_full_match(nconst, 'nm[0-9]{7,}'), false) AS bad_id,
         coalesce((birthYear <> '\N' AND (NOT regexp_full_match(trim(birthYear, ' '), '-?[0-9]+') OR TRY_CAST(trim(birthYear, ' ') AS INTEGER) IS NULL)), false) OR coalesce((deathYear <> '\N' AND (NOT regexp_full_match(trim(deathYear, ' '), '-?[0-9]+') OR TRY_CAST(trim(deathYear, ' ') AS INTEGER) IS NULL)), false) AS bad_number,
         knownForTitles IS NULL AS short
  FROM name_basics_raw
  UNION ALL
  SELECT 'title_crew' AS feed, source_file_name, NOT coalesce(regexp_full_match(tconst, 'tt[0-9]{7,}'), false) AS bad_id,
         false AS bad_number,
         writers IS NULL AS short
  FROM title_crew_raw
  UNION ALL
  SELECT 'title_episode' AS feed, source_file_name, NOT coalesce(regexp_full_match(tconst, 'tt[0-9]{7,}'), false) AS bad_id,
         coalesce((seasonNumber <> '\N' AND (NOT regexp_full_match(trim(seasonNumber, ' '), '-?[0-9]+') OR TRY_CAST(trim(seasonNumber, ' ') AS INTEGER) IS NULL)), false) OR coalesce((episodeNumber <> '\N' AND (NOT regexp_full_match(trim(episodeNumber, ' '), '-?[0-9]+') OR TRY_CAST(trim(episodeNumber, ' ') AS INTEGER) IS NULL)), false) AS bad_number,
         episodeNumber IS NULL AS short
  FROM title_episode_raw
  UNION ALL
  SELECT 'title_ratings' AS feed, source_file_name, NOT coalesce(regexp_full_match(tconst, 'tt[0-9]{7,}'), false) AS bad_id,
         coalesce((averageRating <> '\N' AND (NOT regexp_full_match(trim(averageRating, ' '), '-?[0-9]+(\.[0-9]+)?') OR TRY_CAST(trim(averageRating, ' ') AS DOUBLE) IS NULL)), false) OR coalesce((numVotes <> '\N' AND (NOT regexp_full_match(trim(numVotes, ' '), '-?[0-9]+') OR TRY_CAST(trim(numVotes, ' ') AS BIGINT) IS NULL)), false) AS bad_number,
         numVotes IS NULL AS short
  FROM title_ratings_raw
  UNION ALL
  SELECT 'title_akas' AS feed, source_file_name, NOT coalesce(regexp_full_match(titleId, 'tt[0-9]{7,}'), false) AS bad_id,
         coalesce((ordering <> '\N' AND (NOT regexp_full_match(trim(ordering, ' '), '-?[0-9]+') OR TRY_CAST(trim(ordering, ' ') AS INTEGER) IS NULL)), false) OR coalesce((isOriginalTitle <> '\N' AND (NOT regexp_full_match(trim(isOriginalTitle, ' '), '-?[0-9]+') OR TRY_CAST(trim(isOriginalTitle, ' ') AS SMALLINT) IS NULL)), false) AS bad_number,
         isOriginalTitle IS NULL AS short
  FROM title_akas_raw
  UNION ALL
  SELECT 'title_principals' AS feed, source_file_name, NOT coalesce(regexp_full_match(tconst, 'tt[0-9]{7,}'), false) AS bad_id,
         coalesce((ordering <> '\N' AND (NOT regexp_full_match(trim(ordering, ' '), '-?[0-9]+') OR TRY_CAST(trim(ordering, ' ') AS INTEGER) IS NULL)), false) AS bad_number,
         characters IS NULL AS short
  FROM title_principals_raw
)
SELECT feed, source_file_name, count(*) AS "rows", count(*) FILTER (NOT (bad_id OR bad_number OR short)) AS passed,
       count(*) FILTER (bad_id OR bad_number OR short) AS quarantined, count(*) FILTER (bad_id) AS bad_ids,
       count(*) FILTER (bad_number) AS bad_numbers, count(*) FILTER (short) AS cut_off
FROM judged GROUP BY feed, source_file_name
