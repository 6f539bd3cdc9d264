SELECT p.person_id, p.person_name, t.titles, t.first_year, t.last_year, r.role_name AS main_role, r.n AS main_role_titles
FROM (
  SELECT person_key, count(DISTINCT title_key) AS titles, min(year_key) AS first_year, max(year_key) AS last_year
  FROM fact_title_credit GROUP BY person_key
) t
JOIN (
  SELECT f.person_key, d.role_name, count(DISTINCT f.title_key) AS n,
         row_number() OVER (PARTITION BY f.person_key ORDER BY count(DISTINCT f.title_key) DESC, d.role_name) AS place
  FROM fact_title_credit f JOIN dim_role d ON d.role_key = f.role_key GROUP BY f.person_key, d.role_name
) r ON r.person_key = t.person_key AND r.place = 1
JOIN dim_person p ON p.person_key = t.person_key
