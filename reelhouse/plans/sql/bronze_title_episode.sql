SELECT * FROM prep_title_episode
