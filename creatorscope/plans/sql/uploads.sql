-- One row per (channel_id, video_id) dated by the UTC date of its greatest published_at.
SELECT channel_id, video_id, CAST(max(published_at) AT TIME ZONE 'UTC' AS DATE) AS upload_date
FROM videos GROUP BY channel_id, video_id
