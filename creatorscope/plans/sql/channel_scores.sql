-- uses: enrich_channels
-- Scores of the shortlisted channels; frequency bounds are the shortlist's.
SELECT channel_name, channel_id, appearances, latest_video, sample_titles, matched_queries, subscriber_count,
       video_count, avg_recent_views, days_since_last_upload, posting_cadence_days, view_sub_ratio, recency,
       cadence_score, engagement_score, freq_norm,
       freq_norm * 0.25e0 + recency * 0.25e0 + cadence_score * 0.2e0 + engagement_score * 0.3e0 AS final_score,
       'https://youtube.com/channel/' || channel_id AS youtube_url
FROM (
    SELECT *,
           greatest(0.0e0, 1.0e0 - days_since_last_upload / 60.0e0) AS recency,
           greatest(0.0e0, 1.0e0 - posting_cadence_days / 30.0e0) AS cadence_score,
           CASE WHEN view_sub_ratio >= 0.1e0 THEN least(1.0e0, view_sub_ratio / 0.2e0)
                ELSE view_sub_ratio / 0.1e0 * 0.5e0 END AS engagement_score,
           CASE WHEN hi = lo THEN 0.0e0 ELSE (appearances - lo) / CAST(hi - lo AS DOUBLE) END AS freq_norm
    FROM (
        SELECT e.*,
               avg_recent_views / CAST(CASE WHEN subscriber_count = 0 THEN 1 ELSE subscriber_count END AS DOUBLE) AS view_sub_ratio,
               b.lo, b.hi
        FROM enrich_channels e,
             (SELECT min(appearances) AS lo, max(appearances) AS hi FROM enrich_channels) b
    ) r
) s
ORDER BY final_score DESC, channel_name, channel_id
