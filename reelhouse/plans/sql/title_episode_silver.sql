SELECT * FROM title_episode_silver
