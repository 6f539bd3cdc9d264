SELECT 'dim_title' AS table_name, 'title_key' AS column_name, count(*) AS "rows", count(*) - count(title_key) AS missing FROM dim_title
UNION ALL
SELECT 'dim_title' AS table_name, 'title_id' AS column_name, count(*) AS "rows", count(*) - count(title_id) AS missing FROM dim_title
UNION ALL
SELECT 'dim_title' AS table_name, 'effective_start_date' AS column_name, count(*) AS "rows", count(*) - count(effective_start_date) AS missing FROM dim_title
UNION ALL
SELECT 'dim_title' AS table_name, 'effective_end_date' AS column_name, count(*) AS "rows", count(*) - count(effective_end_date) AS missing FROM dim_title
UNION ALL
SELECT 'dim_title' AS table_name, 'is_current_flag' AS column_name, count(*) AS "rows", count(*) - count(is_current_flag) AS missing FROM dim_title
UNION ALL
SELECT 'dim_person' AS table_name, 'person_key' AS column_name, count(*) AS "rows", count(*) - count(person_key) AS missing FROM dim_person
UNION ALL
SELECT 'dim_person' AS table_name, 'person_id' AS column_name, count(*) AS "rows", count(*) - count(person_id) AS missing FROM dim_person
UNION ALL
SELECT 'dim_genre' AS table_name, 'genre_key' AS column_name, count(*) AS "rows", count(*) - count(genre_key) AS missing FROM dim_genre
UNION ALL
SELECT 'dim_role' AS table_name, 'role_key' AS column_name, count(*) AS "rows", count(*) - count(role_key) AS missing FROM dim_role
UNION ALL
SELECT 'dim_year' AS table_name, 'year_key' AS column_name, count(*) AS "rows", count(*) - count(year_key) AS missing FROM dim_year
UNION ALL
SELECT 'dim_region' AS table_name, 'region_code' AS column_name, count(*) AS "rows", count(*) - count(region_code) AS missing FROM dim_region
UNION ALL
SELECT 'dim_language' AS table_name, 'language_code' AS column_name, count(*) AS "rows", count(*) - count(language_code) AS missing FROM dim_language
UNION ALL
SELECT 'fact_title_credit' AS table_name, 'title_credit_id' AS column_name, count(*) AS "rows", count(*) - count(title_credit_id) AS missing FROM fact_title_credit
UNION ALL
SELECT 'fact_title_credit' AS table_name, 'title_key' AS column_name, count(*) AS "rows", count(*) - count(title_key) AS missing FROM fact_title_credit
UNION ALL
SELECT 'fact_title_credit' AS table_name, 'person_key' AS column_name, count(*) AS "rows", count(*) - count(person_key) AS missing FROM fact_title_credit
UNION ALL
SELECT 'fact_title_credit' AS table_name, 'role_key' AS column_name, count(*) AS "rows", count(*) - count(role_key) AS missing FROM fact_title_credit
UNION ALL
SELECT 'fact_title_credit' AS table_name, 'year_key' AS column_name, count(*) AS "rows", count(*) - count(year_key) AS missing FROM fact_title_credit
UNION ALL
SELECT 'fact_title_rating' AS table_name, 'rating_id' AS column_name, count(*) AS "rows", count(*) - count(rating_id) AS missing FROM fact_title_rating
UNION ALL
SELECT 'fact_title_rating' AS table_name, 'title_key' AS column_name, count(*) AS "rows", count(*) - count(title_key) AS missing FROM fact_title_rating
UNION ALL
SELECT 'fact_title_rating' AS table_name, 'year_key' AS column_name, count(*) AS "rows", count(*) - count(year_key) AS missing FROM fact_title_rating
UNION ALL
SELECT 'bridge_title_genre' AS table_name, 'title_genre_key' AS column_name, count(*) AS "rows", count(*) - count(title_genre_key) AS missing FROM bridge_title_genre
UNION ALL
SELECT 'bridge_title_genre' AS table_name, 'title_key' AS column_name, count(*) AS "rows", count(*) - count(title_key) AS missing FROM bridge_title_genre
UNION ALL
SELECT 'bridge_title_genre' AS table_name, 'genre_key' AS column_name, count(*) AS "rows", count(*) - count(genre_key) AS missing FROM bridge_title_genre
UNION ALL
SELECT 'bridge_title_region_language' AS table_name, 'title_region_language_key' AS column_name, count(*) AS "rows", count(*) - count(title_region_language_key) AS missing FROM bridge_title_region_language
UNION ALL
SELECT 'bridge_title_region_language' AS table_name, 'title_key' AS column_name, count(*) AS "rows", count(*) - count(title_key) AS missing FROM bridge_title_region_language
UNION ALL
SELECT 'bridge_title_region_language' AS table_name, 'region_code' AS column_name, count(*) AS "rows", count(*) - count(region_code) AS missing FROM bridge_title_region_language
UNION ALL
SELECT 'bridge_title_region_language' AS table_name, 'language_code' AS column_name, count(*) AS "rows", count(*) - count(language_code) AS missing FROM bridge_title_region_language
