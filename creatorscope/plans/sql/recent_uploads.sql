-- uses: uploads
SELECT channel_id, rn, video_id, upload_date FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY upload_date DESC, video_id) AS rn FROM uploads
) u WHERE rn <= 5
