SELECT row_number() OVER (ORDER BY videos DESC, channel_id) AS rank, channel_id, videos,
       videos / CAST((SELECT count(DISTINCT video_id) FROM videos) AS DOUBLE) AS share
FROM (SELECT channel_id, count(DISTINCT video_id) AS videos FROM videos GROUP BY channel_id) c
ORDER BY videos DESC, channel_id LIMIT 100
