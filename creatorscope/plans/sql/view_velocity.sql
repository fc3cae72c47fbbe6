-- uses: upsert_video_stats, upsert_video_catalog
SELECT channel_id, video_id, view_count, age_days, velocity FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY velocity DESC, video_id) AS rn FROM (
        SELECT c.channel_id, s.video_id, s.view_count, a.age_days, s.view_count / a.age_days AS velocity
        FROM upsert_video_stats s JOIN upsert_video_catalog c ON s.video_id = c.video_id,
             LATERAL (SELECT greatest(1.0e0, (epoch_us(s.captured_at) - epoch_us(c.published_at)) / 86400000000.0e0) AS age_days) a
        WHERE s.view_count IS NOT NULL) v
) r WHERE rn = 1
