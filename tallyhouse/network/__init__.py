"""Account relationships: referrals, sales teams and shared phones or devices."""
