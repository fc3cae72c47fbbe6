-- uses: recent_uploads, recent_video_views
SELECT d.channel_id, d.n_recent,
       coalesce(v.avg_views, 0.0) AS avg_recent_views,
       date_diff('day', d.newest, DATE '2026-07-01') AS days_since_last_upload,
       CASE WHEN d.n_recent < 2 THEN 999.0e0 ELSE date_diff('day', d.oldest, d.newest) / CAST(d.n_recent - 1 AS DOUBLE) END AS posting_cadence_days
FROM (SELECT channel_id, count(*) AS n_recent, max(upload_date) AS newest, min(upload_date) AS oldest
      FROM recent_uploads GROUP BY channel_id) d
LEFT JOIN (SELECT channel_id, avg(view_count) AS avg_views FROM recent_video_views GROUP BY channel_id) v
       ON d.channel_id = v.channel_id
