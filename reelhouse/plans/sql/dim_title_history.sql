SELECT * FROM dim_title_history
