SELECT * FROM prep_title_principals
