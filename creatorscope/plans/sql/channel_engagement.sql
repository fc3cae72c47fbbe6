-- uses: upsert_video_stats
SELECT channel_id, videos, views, likes, comments,
       CASE WHEN views <> 0 THEN likes / CAST(views AS DOUBLE) END AS like_rate,
       CASE WHEN views <> 0 THEN comments / CAST(views AS DOUBLE) END AS comment_rate
FROM (SELECT channel_id, count(*) AS videos, CAST(coalesce(sum(view_count), 0) AS BIGINT) AS views,
             CAST(coalesce(sum(like_count), 0) AS BIGINT) AS likes, CAST(coalesce(sum(comment_count), 0) AS BIGINT) AS comments
      FROM upsert_video_stats GROUP BY channel_id) s
