-- uses: channel_stat_responses
SELECT request_id, channel_id, requested_at, has_item, subscriber_count, video_count, channel_views
FROM channel_stat_responses
