-- uses: recent_uploads
SELECT a.channel_id, a.rn, date_diff('day', b.upload_date, a.upload_date) AS gap_days
FROM recent_uploads a JOIN recent_uploads b ON a.channel_id = b.channel_id AND b.rn = a.rn + 1
