WITH RECURSIVE marks AS (
    SELECT user_id, 'phone' AS kind, phone AS mark FROM users WHERE phone <> ''
    UNION ALL
    SELECT user_id, 'device', device_id FROM user_devices SEMI JOIN users USING (user_id)
    WHERE device_id NOT IN ('', 'dev-0000000000000000')
),
spokes AS (SELECT user_id, min(user_id) OVER (PARTITION BY kind, mark) AS hub FROM marks),
links (here, there) AS (SELECT user_id, hub FROM spokes UNION SELECT hub, user_id FROM spokes),
reach (user_id, origin) AS (
    SELECT hub, hub FROM spokes
    UNION
    SELECT there, origin FROM reach JOIN links ON here = user_id WHERE there > origin
),
members AS (SELECT user_id, min(origin) AS group_id FROM reach GROUP BY user_id)
SELECT
    user_id, group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    count(*) FILTER (user_status = 1) OVER (PARTITION BY group_id) AS banned_in_group
FROM members JOIN users USING (user_id)
QUALIFY group_size > 1
