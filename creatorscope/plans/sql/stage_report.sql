-- uses: discover_channels
SELECT channel_name, channel_id, final_score, view_sub_ratio, recency, cadence_score, engagement_score, subscriber_count
FROM discover_channels ORDER BY final_score DESC, channel_name, channel_id LIMIT 20
