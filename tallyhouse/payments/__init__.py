"""Analytics over the deposit and withdrawal ledgers."""
