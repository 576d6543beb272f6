SELECT * FROM ({{feeds/payment_records}})
QUALIFY seq = max(seq) OVER (PARTITION BY feed, user_id, create_time)
