SELECT tconst AS title_id, load_dt, source_file_name,
       sha256(concat(
         CASE WHEN tconst IS NULL THEN '-' ELSE CAST(octet_length(encode(tconst)) AS VARCHAR) || ':' || tconst END,
         CASE WHEN titleType IS NULL THEN '-' ELSE CAST(octet_length(encode(titleType)) AS VARCHAR) || ':' || titleType END,
         CASE WHEN primaryTitle IS NULL THEN '-' ELSE CAST(octet_length(encode(primaryTitle)) AS VARCHAR) || ':' || primaryTitle END,
         CASE WHEN originalTitle IS NULL THEN '-' ELSE CAST(octet_length(encode(originalTitle)) AS VARCHAR) || ':' || originalTitle END,
         CASE WHEN isAdult IS NULL THEN '-' ELSE CAST(octet_length(encode(isAdult)) AS VARCHAR) || ':' || isAdult END,
         CASE WHEN startYear IS NULL THEN '-' ELSE CAST(octet_length(encode(startYear)) AS VARCHAR) || ':' || startYear END,
         CASE WHEN endYear IS NULL THEN '-' ELSE CAST(octet_length(encode(endYear)) AS VARCHAR) || ':' || endYear END,
         CASE WHEN runtimeMinutes IS NULL THEN '-' ELSE CAST(octet_length(encode(runtimeMinutes)) AS VARCHAR) || ':' || runtimeMinutes END,
         CASE WHEN genres IS NULL THEN '-' ELSE CAST(octet_length(encode(genres)) AS VARCHAR) || ':' || genres END
       )) AS record_hash
FROM title_basics_raw
