SELECT DISTINCT 'region' AS kind, region AS code FROM title_akas_silver
WHERE region IS NOT NULL AND region NOT IN (SELECT region_code FROM dim_region WHERE region_code IS NOT NULL)
UNION ALL
SELECT DISTINCT 'language', language FROM title_akas_silver
WHERE language IS NOT NULL AND language NOT IN (SELECT language_code FROM dim_language WHERE language_code IS NOT NULL)
