SELECT
    feed, user_id, create_time,
    stored.amount AS stored_amount, synced.amount AS new_amount,
    stored.status AS stored_status, synced.status AS new_status,
    ifnull(stored.status IN ('2', '3', '4'), false) AS was_finished,
    stored.update_time IS NOT NULL AND ifnull(synced.update_time < stored.update_time, true) AS is_stale
FROM ledger_entries AS stored JOIN ({{feeds/synced_ledger}}) AS synced USING (feed, user_id, create_time)
WHERE stored.amount <> synced.amount OR stored.status IS DISTINCT FROM synced.status
