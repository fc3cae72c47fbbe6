-- uses: upsert_video_catalog
SELECT video_id, channel_id, title, published_at FROM upsert_video_catalog
WHERE CAST(published_at AT TIME ZONE 'UTC' AS DATE) >= DATE '2024-01-01'
