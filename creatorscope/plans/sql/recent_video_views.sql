-- uses: recent_uploads, upsert_video_stats
SELECT r.channel_id, r.rn, r.video_id, r.upload_date, coalesce(s.view_count, 0) AS view_count
FROM recent_uploads r JOIN upsert_video_stats s ON r.video_id = s.video_id
