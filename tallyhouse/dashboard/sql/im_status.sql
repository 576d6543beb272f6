SELECT
    row_number() OVER (ORDER BY count(*) DESC, im_user_status NULLS LAST)::INTEGER AS position,
    coalesce(im_user_status, 'Unknown') AS status,
    count(*) AS count
FROM user_im
GROUP BY im_user_status
