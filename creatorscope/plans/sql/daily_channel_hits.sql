-- uses: video_search_hits
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, channel_id, count(*) AS hits,
       count(DISTINCT video_id) AS distinct_videos, count(DISTINCT query_idx) AS queries
FROM video_search_hits WHERE channel_id IS NOT NULL GROUP BY 1, 2
