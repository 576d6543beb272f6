WITH sightings AS (
    SELECT
        user_id, create_time, seq, fetched_at, ifnull(status, '0') AS state,
        lag(ifnull(status, '0')) OVER (withdrawal ORDER BY seq) AS earlier,
        row_number() OVER (withdrawal ORDER BY seq) AS place,
        count(*) OVER withdrawal AS places
    FROM ({{feeds/payment_records}})
    WHERE feed = 'withdrawals'
    WINDOW withdrawal AS (PARTITION BY user_id, create_time)
)
SELECT
    user_id, create_time,
    (row_number() OVER versions)::INTEGER AS version,
    state AS status,
    seq AS from_seq,
    fetched_at AS valid_from,
    lead(fetched_at) OVER versions AS valid_to,
    ifnull(lead(place) OVER versions, places + 1) - place AS records,
    ifnull(earlier IN ('2', '3', '4'), false) AS reopened
FROM sightings
WHERE state IS DISTINCT FROM earlier
WINDOW versions AS (PARTITION BY user_id, create_time ORDER BY seq)
