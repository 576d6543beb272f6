SELECT term, user_id, username, phone
FROM (SELECT *, unnest(['KALO', 'a_r', '555%777', 'ŽÓR', 'n\_', '\%']) AS term FROM users)
WHERE lower(username) LIKE '%' || lower(term) || '%' ESCAPE '\'
   OR lower(phone) LIKE '%' || lower(term) || '%' ESCAPE '\'
