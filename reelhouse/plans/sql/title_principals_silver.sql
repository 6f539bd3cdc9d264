SELECT * FROM title_principals_silver
