WITH slices (chart, position, label, count) AS (
    SELECT 'platform', * FROM ({{dashboard/platform_split}})
    UNION ALL SELECT 'channel', * FROM ({{dashboard/channel_split}})
    UNION ALL SELECT 'im_status', * FROM ({{dashboard/im_status}})
)
SELECT *, ((1000 * count // sum(count) OVER (PARTITION BY chart) + 5) // 10)::INTEGER AS percent
FROM slices
