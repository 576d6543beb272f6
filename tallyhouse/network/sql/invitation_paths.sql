-- Every account with each account that it reaches through inviters, itself included, by walking link by link.
WITH RECURSIVE links AS (
    SELECT invitee.user_id, inviter.user_id AS inviter
    FROM user_agents AS invitee
    LEFT JOIN user_agents AS inviter ON inviter.user_id = nullif(invitee.inviter_user_id, 0)
),
paths (user_id, reached, next, distance, visited) AS (
    SELECT user_id, user_id, inviter, 0, [user_id] FROM links
    UNION ALL
    SELECT paths.user_id, links.user_id, links.inviter, distance + 1, list_append(visited, links.user_id)
    FROM paths JOIN links ON links.user_id = paths.next
    WHERE NOT list_contains(visited, links.user_id)
)
SELECT * FROM paths
