-- uses: video_search_hits
SELECT month, rank, channel_name, channel_id, appearances FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY appearances DESC, channel_name, channel_id) AS rank
    FROM (SELECT CAST(date_trunc('month', CAST(requested_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month, channel_name, channel_id,
                 count(video_id) AS appearances
          FROM video_search_hits WHERE channel_name IS NOT NULL AND channel_id IS NOT NULL
          GROUP BY 1, 2, 3) c
) r WHERE rank <= 30
