"""SQL expressions for classifying ledger entries. Statuses are strings and must match exactly."""

COMPLETED = "status = '2'"
REJECTED = "status = '3'"
UNSUCCESSFUL = "status IN ('3', '4')"
FINAL_STATUSES = "('2', '3', '4')"
COMPLETED_DEPOSIT = f"(feed = 'deposits' AND {COMPLETED})"
COMPLETED_WITHDRAWAL = f"(feed = 'withdrawals' AND {COMPLETED})"
# A null status is usually a 0 ("under review") that was dropped by the upstream feed.
OPEN_WITHDRAWAL = "(feed = 'withdrawals' AND (status IN ('0', '1') OR status IS NULL))"

SIGNED_AMOUNT = "IF(feed = 'deposits', amount, -amount)"
