-- uses: channel_stat_responses
-- Latest usable statistics response per channel.
SELECT channel_id, subscriber_count, video_count, channel_views, hidden_subscribers, requested_at, request_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM channel_stat_responses
) s
WHERE rn = 1
