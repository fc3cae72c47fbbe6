-- uses: video_search_hits
SELECT month, new_channels, CAST(sum(new_channels) OVER (ORDER BY month) AS BIGINT) AS cumulative_channels
FROM (SELECT month, count(*) AS new_channels FROM (
          SELECT channel_id, CAST(date_trunc('month', CAST(min(requested_at) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month
          FROM video_search_hits WHERE channel_id IS NOT NULL GROUP BY channel_id) f
      GROUP BY month) m
