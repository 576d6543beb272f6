SELECT row_number() OVER (ORDER BY create_time DESC NULLS FIRST, user_id) AS position, *
FROM ({{accounts/account_view}})
