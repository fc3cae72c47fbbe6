-- uses: join_post_counts
SELECT channel_name, channel_id, appearances, latest_video, sample_titles, matched_queries, subscriber_count,
       video_count, avg_recent_views, days_since_last_upload, posting_cadence_days, view_sub_ratio, recency,
       cadence_score, engagement_score, freq_norm, final_score, youtube_url, name_norm, linkedin_url,
       li_post_appearances, has_linkedin, cross_source_bonus, final_score + cross_source_bonus AS combined_score
FROM (
    SELECT *, CAST(has_linkedin AS DOUBLE) * 0.1e0 + CAST(li_post_appearances > 0 AS INTEGER) * 0.1e0 AS cross_source_bonus
    FROM (
        SELECT * REPLACE (coalesce(li_post_appearances, 0) AS li_post_appearances),
               CAST(linkedin_url IS NOT NULL AS BIGINT) AS has_linkedin
        FROM join_post_counts
    ) a
) b
ORDER BY combined_score DESC, channel_name, channel_id, linkedin_url NULLS LAST, li_post_appearances
LIMIT 15
