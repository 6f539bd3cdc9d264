SELECT * FROM title_basics_silver
