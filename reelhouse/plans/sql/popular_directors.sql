SELECT CAST(row_number() OVER (ORDER BY total_votes DESC, person_id ASC) AS INTEGER) AS rank,
       person_id, person_name, movies, total_votes, weighted_rating
FROM (
  SELECT p.person_id, p.person_name, count(DISTINCT m.title_key) AS movies,
         CAST(coalesce(sum(m.num_votes), 0) AS BIGINT) AS total_votes,
         CASE WHEN sum(m.num_votes) FILTER (WHERE m.average_rating IS NOT NULL) <> 0
              THEN sum(m.average_rating * m.num_votes) / sum(m.num_votes) FILTER (WHERE m.average_rating IS NOT NULL) END AS weighted_rating
  FROM fact_title_crew c
  JOIN movies m ON m.title_key = c.title_key
  JOIN dim_person p ON p.person_key = c.person_key
  WHERE c.crew_role = 'director'
  GROUP BY p.person_id, p.person_name
)
ORDER BY total_votes DESC, person_id ASC
LIMIT 20
