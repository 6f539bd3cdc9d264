SELECT title_id, l.average_rating, l.num_votes, l.load_dt, lowest_rating, highest_rating, loads
FROM latest_ratings l JOIN (
  SELECT title_id, min(average_rating) AS lowest_rating, max(average_rating) AS highest_rating, count(DISTINCT load_dt) AS loads
  FROM prep_title_ratings WHERE title_id IS NOT NULL AND average_rating IS NOT NULL AND num_votes IS NOT NULL GROUP BY title_id
) USING (title_id)
