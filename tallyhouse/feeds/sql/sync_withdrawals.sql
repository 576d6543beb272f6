SELECT * EXCLUDE (feed, records) FROM ({{feeds/synced_ledger}}) WHERE feed = 'withdrawals'
