SELECT d.title_key, d.title_id, d.parent_title_id, p.title_key AS parent_title_key
FROM dim_title d LEFT JOIN dim_title p ON p.title_id = d.parent_title_id
