WITH invitees AS (
    SELECT inviter_user_id AS inviter, total_deposits FROM user_agents LEFT JOIN user_financials USING (user_id)
),
agents AS (
    SELECT
        user_id AS agent_id, username, city, agent_level,
        (SELECT count(*) FROM invitees WHERE inviter = user_id) AS referrals,
        (SELECT ifnull(sum(total_deposits), 0) FROM invitees WHERE inviter = user_id)::DECIMAL(28, 2) AS referred_deposits
    FROM user_agents JOIN users USING (user_id)
    WHERE agent_status = 3
)
SELECT row_number() OVER (ORDER BY referrals DESC, agent_id)::INTEGER AS position, *
FROM agents
QUALIFY position <= 50
