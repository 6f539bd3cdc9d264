, people AS (
  SELECT DISTINCT s.title_id, s.person_id FROM title_principals_silver s JOIN movies m ON m.title_id = s.title_id WHERE s.person_id IS NOT NULL
), sizes AS (
  SELECT title_id, count(*) AS n FROM people GROUP BY title_id
), shared AS (
  SELECT a.title_id, b.title_id AS similar_title_id, count(*) AS shared_people
  FROM people a JOIN people b ON a.person_id = b.person_id AND a.title_id <> b.title_id GROUP BY 1, 2
), ranked AS (
  SELECT s.*, s.shared_people / (x.n + y.n - s.shared_people) AS similarity,
         row_number() OVER (PARTITION BY s.title_id ORDER BY s.shared_people / (x.n + y.n - s.shared_people) DESC, s.similar_title_id) AS rank
  FROM shared s JOIN sizes x ON x.title_id = s.title_id JOIN sizes y ON y.title_id = s.similar_title_id
)
SELECT r.title_id, CAST(r.rank AS INTEGER) AS rank, r.similar_title_id, m.primary_title AS similar_title, r.shared_people, r.similarity
FROM ranked r JOIN movies m ON m.title_id = r.similar_title_id WHERE r.rank <= 10
