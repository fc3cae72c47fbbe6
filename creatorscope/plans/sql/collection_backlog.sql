-- uses: channel_appearances, ingest_channel_stat_log, recent_uploads, upsert_video_stats, web_search_requests
WITH found AS (SELECT channel_id, CAST(sum(appearances) AS BIGINT) AS n FROM channel_appearances GROUP BY 1)
SELECT 'channel_stats' AS lookup, channel_id AS target, n AS appearances
FROM found WHERE channel_id NOT IN (SELECT channel_id FROM ingest_channel_stat_log)
UNION ALL
SELECT 'uploads', channel_id, n FROM found WHERE channel_id NOT IN (SELECT channel_id FROM recent_uploads)
UNION ALL
SELECT 'video_stats', video_id, CAST(sum(n) AS BIGINT) FROM recent_uploads JOIN found USING (channel_id)
WHERE video_id NOT IN (SELECT video_id FROM upsert_video_stats) GROUP BY video_id
UNION ALL
SELECT 'profile', channel_name, CAST(sum(appearances) AS BIGINT) FROM channel_appearances
WHERE NOT EXISTS (SELECT 1 FROM web_search_requests r WHERE r.kind = 'profile' AND r.name = channel_name) GROUP BY channel_name
