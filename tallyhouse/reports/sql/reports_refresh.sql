WITH headlines (report, position, subject, value) AS (
    SELECT 'top_depositors', position, user_id::VARCHAR, total_deposits FROM ({{reports/top_depositors}})
    UNION ALL SELECT 'top_withdrawals', position, user_id::VARCHAR, total_withdrawals FROM ({{reports/top_withdrawals}})
    UNION ALL SELECT 'high_balance_users', position, user_id::VARCHAR, balance FROM ({{reports/high_balance_users}})
    UNION ALL SELECT 'inactive_users', position, user_id::VARCHAR, balance FROM ({{reports/inactive_users}})
    UNION ALL SELECT 'zero_deposit_users', position, user_id::VARCHAR, 0 FROM ({{reports/zero_deposit_users}})
    UNION ALL SELECT 'agent_performance', position, agent_id::VARCHAR, referred_deposits FROM ({{reports/agent_performance}})
    UNION ALL SELECT 'channel_performance', position, channel, total_deposits FROM ({{reports/channel_performance}})
    UNION ALL SELECT 'city_financials', position, city, total_deposits FROM ({{reports/city_financials}})
    UNION ALL SELECT 'new_users_summary', position, date::VARCHAR, total_deposits FROM ({{reports/new_users_summary}})
)
SELECT report, position, subject, value::DECIMAL(28, 2) AS value FROM headlines
