SELECT decade, region_code, movies, movies / sum(movies) OVER (PARTITION BY decade) AS share,
       CAST(rank() OVER (PARTITION BY decade ORDER BY movies DESC) AS INTEGER) AS rank
FROM (SELECT CAST(floor(m.year / 10) * 10 AS INTEGER) AS decade, r.region_code, count(DISTINCT m.title_id) AS movies
      FROM movies m JOIN movie_regions r ON r.title_id = m.title_id WHERE m.year IS NOT NULL GROUP BY ALL)
