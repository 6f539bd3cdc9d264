SELECT * FROM latest_ratings
