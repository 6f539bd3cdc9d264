SELECT * FROM title_akas_silver
