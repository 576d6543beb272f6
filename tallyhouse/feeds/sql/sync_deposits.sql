SELECT * EXCLUDE (feed, stored_status) FROM ({{feeds/synced_ledger}}) WHERE feed = 'deposits'
