-- with: _lineage, _member_snapshots, _member_alerts, _asset_totals, _install_windows
alerts AS (
    SELECT * FROM member_alert_rows
    UNION ALL SELECT * FROM release_alert_rows
    UNION ALL SELECT * FROM formula_alert_rows
)
SELECT a.feed, a.target, a.poll_id, a.item, c.channel, c.kind, c.url,
       CASE c.kind
           WHEN 'slack' THEN CAST(json_object('text', a.message, 'username', 'slackbot',
                'icon_emoji', ':chart_with_upwards_trend:', 'mrkdwn', true) AS VARCHAR)
           WHEN 'discord' THEN CAST(json_object('content', a.message) AS VARCHAR)
       END AS body
FROM alerts a, alert_channels c
WHERE c.url IS NOT NULL AND c.url <> ''
