WITH figures (panel, position, label, value) AS (
    SELECT
        'summary',
        unnest(range(1, 12)),
        unnest(['total_users', 'active_users', 'banned_users', 'test_users', 'total_deposits', 'total_withdrawals',
                'total_balance', 'total_recharges', 'approved_agents', 'total_frozen', 'avg_deposit']),
        unnest([total_users, active_users, banned_users, test_users, total_deposits, total_withdrawals,
                total_balance, total_recharges, approved_agents, total_frozen, avg_deposit])
    FROM ({{dashboard/summary}})
    UNION ALL SELECT 'registrations_over_time', position, date::VARCHAR, count FROM ({{dashboard/registrations_over_time}})
    UNION ALL SELECT 'daily_active_users', position, date::VARCHAR, count FROM ({{dashboard/daily_active_users}})
    UNION ALL SELECT 'top_cities', * FROM ({{dashboard/top_cities}})
    UNION ALL SELECT 'agent_funnel', * FROM ({{dashboard/agent_funnel}})
    UNION ALL SELECT 'balance_distribution', * FROM ({{dashboard/balance_distribution}})
    UNION ALL SELECT 'member_levels', * FROM ({{dashboard/member_levels}})
    UNION ALL SELECT 'platform_split', * FROM ({{dashboard/platform_split}})
    UNION ALL SELECT 'channel_split', * FROM ({{dashboard/channel_split}})
    UNION ALL SELECT 'deposit_distribution', * FROM ({{dashboard/deposit_distribution}})
    UNION ALL SELECT 'im_status', * FROM ({{dashboard/im_status}})
)
SELECT panel, position::INTEGER AS position, label, value::DECIMAL(28, 2) AS value FROM figures
