SELECT * FROM ({{feeds/staging_rows}}) WHERE user_id IS NOT NULL AND create_time IS NOT NULL
