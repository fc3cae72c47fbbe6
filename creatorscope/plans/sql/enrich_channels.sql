-- uses: channel_appearances, latest_channel_stats, channel_activity
SELECT c.channel_name, c.channel_id, c.appearances, c.latest_video, c.sample_titles, c.matched_queries,
       coalesce(s.subscriber_count, 0) AS subscriber_count, coalesce(s.video_count, 0) AS video_count,
       coalesce(a.avg_recent_views, 0.0) AS avg_recent_views,
       coalesce(a.days_since_last_upload, 9999) AS days_since_last_upload,
       coalesce(a.posting_cadence_days, 999.0e0) AS posting_cadence_days
FROM channel_appearances c
LEFT JOIN latest_channel_stats s ON c.channel_id = s.channel_id
LEFT JOIN channel_activity a ON c.channel_id = a.channel_id
