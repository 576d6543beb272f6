SELECT
    user_id,
    im_customer AS desk,
    row_number() OVER (PARTITION BY im_customer ORDER BY next_flow_up_time, user_id) AS position,
    username,
    phone,
    next_flow_up_time,
    (DATE '2024-02-01' - next_flow_up_time::DATE)::INTEGER AS days_overdue,
    last_active_time
FROM ({{accounts/account_view}})
WHERE user_status = 0
  AND next_flow_up_time <= TIMESTAMP '2024-02-01'
  AND ifnull(flow_up_time < next_flow_up_time, true)
