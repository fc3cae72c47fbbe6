-- uses: recent_uploads
SELECT channel_id, string_agg(video_id, ',' ORDER BY rn) AS video_ids, list(upload_date ORDER BY rn) AS upload_dates
FROM recent_uploads GROUP BY channel_id
