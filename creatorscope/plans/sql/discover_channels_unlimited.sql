-- uses: channel_scores
SELECT * FROM channel_scores ORDER BY final_score DESC, channel_name, channel_id
