SELECT
    user_id,
    CASE WHEN next IS NULL THEN 'rooted' WHEN next = user_id THEN 'in_loop' ELSE 'below_loop' END AS state,
    if(next IS NULL, reached, list_min(visited[list_position(visited, next):])) AS root_id,
    if(next IS NULL, distance, list_position(visited, next) - 1)::INTEGER AS depth
FROM ({{network/invitation_paths}})
WHERE next IS NULL OR list_contains(visited, next)
